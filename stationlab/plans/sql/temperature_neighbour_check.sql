-- Temperature readings far from an estimate made of the nearest stations that reported that day.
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
readings AS (
    SELECT c.*, avg(value) OVER (PARTITION BY c.station_id, element, month(obs_date)) AS normal, latitude, longitude
    FROM clean c JOIN stations USING (station_id) WHERE element IN ('TMAX', 'TMIN') AND latitude IS NOT NULL AND longitude IS NOT NULL
),
pairs AS (
    SELECT a.station_id, b.station_id AS near, 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS km
    FROM stations a JOIN stations b ON a.station_id <> b.station_id
),
met AS (
    SELECT r.station_id, r.obs_date, r.element, r.value, r.normal, o.value - o.normal AS departure, 1 / (1 + km * km) AS w
    FROM readings r JOIN pairs p ON r.station_id = p.station_id AND km <= 500
    JOIN readings o ON o.station_id = p.near AND o.obs_date = r.obs_date AND o.element = r.element
    QUALIFY row_number() OVER (PARTITION BY r.station_id, r.obs_date, r.element ORDER BY km, near) <= 5
)
SELECT station_id, obs_date, element, value, any_value(normal) + sum(w * departure) / sum(w) AS estimate, count(*)::INTEGER AS neighbours
FROM met GROUP BY 1, 2, 3, 4 HAVING abs(value - (any_value(normal) + sum(w * departure) / sum(w))) >= 100
