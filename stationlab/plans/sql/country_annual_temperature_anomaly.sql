-- Yearly mean per country and element against the 1961-1990 mean.
WITH t AS (
    SELECT substr(station_id, 1, 2) AS country_code, element, CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') AND obs_date NOT LIKE '0000%' THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS d, CASE WHEN regexp_full_match(value, '-?[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS value
    FROM observations WHERE element IN ('TMAX', 'TMIN')
),
y AS (
    SELECT country_code, element, CAST(year(d) AS INTEGER) AS year,
           CAST(sum(value) AS DOUBLE) AS s, count(*) AS n
    FROM t WHERE d IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2, 3
),
b AS (
    SELECT country_code, element,
           sum(s) FILTER (WHERE year BETWEEN 1961 AND 1990) / sum(n) FILTER (WHERE year BETWEEN 1961 AND 1990) AS baseline
    FROM y GROUP BY 1, 2
)
SELECT y.country_code, y.element, y.year, s / n AS avg_value, b.baseline, s / n - b.baseline AS anomaly
FROM y LEFT JOIN b ON y.country_code = b.country_code AND y.element = b.element
