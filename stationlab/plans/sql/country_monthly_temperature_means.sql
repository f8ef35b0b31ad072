-- Mean TMAX and TMIN per country and calendar month.
WITH t AS (
    SELECT substr(station_id, 1, 2) AS country_code, element, CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') AND obs_date NOT LIKE '0000%' THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS d, CASE WHEN regexp_full_match(value, '-?[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS value
    FROM observations WHERE element IN ('TMAX', 'TMIN')
)
SELECT country_code, element, CAST(month(d) AS INTEGER) AS month, avg(value) AS avg_value, count(*) AS n
FROM t WHERE d IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2, 3
