-- Rows delivered in the 2015-2020 yearly files, per file and together.
WITH y AS (SELECT CAST(unnest(range(2015, 2021)) AS INTEGER) AS file_year),
c AS (SELECT CAST(substr(source_file, 7, 4) AS INTEGER) AS file_year, count(*) AS n FROM observations
      WHERE source_file IN ('daily/2015.csv.gz', 'daily/2016.csv.gz', 'daily/2017.csv.gz',
                            'daily/2018.csv.gz', 'daily/2019.csv.gz', 'daily/2020.csv.gz')
      GROUP BY 1),
per AS (SELECT y.file_year, CAST(coalesce(c.n, 0) AS BIGINT) AS n FROM y LEFT JOIN c ON y.file_year = c.file_year)
SELECT file_year, n FROM per
UNION ALL SELECT CAST(NULL AS INTEGER), CAST(sum(n) AS BIGINT) FROM per
