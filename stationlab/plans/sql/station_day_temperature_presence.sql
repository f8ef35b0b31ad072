-- TMIN and TMAX rows per station-day with a core element.
WITH t AS (SELECT station_id, CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') AND obs_date NOT LIKE '0000%' THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS d, element FROM observations WHERE element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN'))
SELECT station_id, d AS obs_date, count(*) FILTER (WHERE element = 'TMIN') AS n_tmin,
       count(*) FILTER (WHERE element = 'TMAX') AS n_tmax
FROM t WHERE d IS NOT NULL GROUP BY 1, 2
