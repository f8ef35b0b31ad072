-- Distinct reporting stations and rows per country and year.
WITH t AS (SELECT substr(station_id, 1, 2) AS country_code, CAST(year(CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') AND obs_date NOT LIKE '0000%' THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END) AS INTEGER) AS year, station_id
           FROM observations)
SELECT country_code, year, count(DISTINCT station_id) AS stations, count(*) AS rows
FROM t WHERE year IS NOT NULL GROUP BY 1, 2
