-- Distinct reporting stations and rows per country, decade and core element.
WITH t AS (SELECT substr(station_id, 1, 2) AS country_code,
                  CAST(floor(year(CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') AND obs_date NOT LIKE '0000%' THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END) / 10) * 10 AS INTEGER) AS decade, element, station_id
           FROM observations WHERE element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN'))
SELECT country_code, decade, element, count(DISTINCT station_id) AS stations, count(*) AS rows
FROM t WHERE decade IS NOT NULL GROUP BY 1, 2, 3
