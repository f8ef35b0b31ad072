-- Monthly temperature anomaly against 1961-1990, averaged in 5-degree cells weighted by area.
WITH typed AS (
    SELECT *, CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') AND obs_date NOT LIKE '0000%' THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS d,
           CASE WHEN regexp_full_match(value, '-?[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS v
    FROM observations
),
best AS (
    SELECT station_id, d, element, v, q_flag FROM typed WHERE d IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY station_id, d, element ORDER BY loaded_at DESC, v DESC NULLS LAST) = 1
),
clean AS (
    SELECT station_id, d AS obs_date, element, any_value(v) AS value, substr(station_id, 1, 2) AS country_code, year(d)::INTEGER AS year
    FROM best WHERE station_id IN (SELECT station_id FROM stations)
    GROUP BY station_id, d, element
    HAVING count(q_flag) = 0 AND any_value(v) IS NOT NULL AND any_value(v) NOT IN (9999, -9999)
       AND NOT (coalesce(element, '') IN ('TMAX', 'TMIN') AND any_value(v) NOT BETWEEN -900 AND 600)
       AND NOT (coalesce(element, '') = 'PRCP' AND any_value(v) NOT BETWEEN 0 AND 20000)
),
monthly AS (
    SELECT station_id, element, year, month(obs_date)::INTEGER AS month, avg(value) AS mean
    FROM clean WHERE element IN ('TMAX', 'TMIN') GROUP BY ALL
),
normal AS (
    SELECT station_id, element, month, avg(mean) AS normal
    FROM monthly WHERE year BETWEEN 1961 AND 1990 GROUP BY ALL
),
cells AS (
    SELECT element, year, month, least(floor(latitude / 5), 17) AS y,
           CASE WHEN longitude = 180 THEN -36 ELSE floor(longitude / 5) END AS x,
           count(*) AS stations, avg(mean - normal) AS anomaly
    FROM monthly JOIN normal USING (station_id, element, month) JOIN stations USING (station_id)
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL
)
SELECT element, year, month, sum(stations)::BIGINT AS stations, count(*) AS cells,
       round(sum(anomaly * cos(radians(y * 5 + 2.5))) / sum(cos(radians(y * 5 + 2.5))), 6) AS anomaly
FROM cells GROUP BY ALL
