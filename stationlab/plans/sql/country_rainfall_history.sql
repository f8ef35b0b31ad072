-- One country's yearly rainfall means, newest first.
WITH prcp AS (
    SELECT substr(station_id, 1, 2) AS country_code, CAST(year(CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') AND obs_date NOT LIKE '0000%' THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END) AS INTEGER) AS year, CASE WHEN regexp_full_match(value, '-?[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS value
    FROM observations WHERE element = 'PRCP'
),
sums AS (
    SELECT country_code, year, CAST(sum(value) AS BIGINT) AS s, count(value) AS n
    FROM prcp WHERE year IS NOT NULL GROUP BY 1, 2
),
countries AS (
    SELECT trim(substr(line, 1, 2)) AS country_code, min(trim(substr(line, 4, 47))) AS country_name
    FROM country_lines GROUP BY 1
),
rainfall AS (
    SELECT a.country_code, a.year,
           CASE WHEN n > 0 THEN sign(s) * ((200 * abs(s) + n) // (2 * n)) / 100.0 END AS avg_prcp,
           c.country_name
    FROM sums a LEFT JOIN countries c USING (country_code)
)
SELECT * FROM rainfall WHERE country_code = 'EK' ORDER BY year DESC
