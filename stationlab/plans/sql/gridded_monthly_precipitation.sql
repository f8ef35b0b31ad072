-- Monthly precipitation at the centres of 2.5-degree cells, from the stations within 500 km.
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
    SELECT station_id, year, month(obs_date)::INTEGER AS month, avg(value) AS v FROM clean WHERE element = 'PRCP' GROUP BY 1, 2, 3
),
grid AS (
    SELECT y.i * 2.5::DOUBLE - 88.75 AS latitude, x.i * 2.5::DOUBLE - 178.75 AS longitude FROM range(72) y(i), range(144) x(i)
),
reach AS (
    SELECT s.station_id, g.latitude, g.longitude, 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(g.latitude - s.latitude) / 2), 2) + cos(radians(s.latitude)) * cos(radians(g.latitude)) * pow(sin(radians(g.longitude - s.longitude) / 2), 2)))) AS km FROM stations s, grid g
    WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL
)
SELECT latitude, longitude, year, month, count(*) AS stations, sum(v / (1 + km * km)) / sum(1 / (1 + km * km)) / 10 AS prcp_mm
FROM monthly JOIN reach USING (station_id) WHERE km <= 500 GROUP BY 1, 2, 3, 4
