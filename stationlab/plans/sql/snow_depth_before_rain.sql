-- The latest snow depth of the seven days before each day with rain and no snowfall.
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
rain AS (
    SELECT station_id, obs_date, value AS prcp FROM clean r WHERE element = 'PRCP' AND value > 0 AND NOT EXISTS (
        SELECT 1 FROM clean s WHERE s.station_id = r.station_id AND s.obs_date = r.obs_date AND s.element = 'SNOW' AND s.value > 0)
),
depths AS (SELECT station_id, obs_date, value FROM clean WHERE element = 'SNWD'),
latest AS (
    SELECT r.station_id, r.obs_date, max(d.obs_date) AS depth_date
    FROM rain r JOIN depths d ON d.station_id = r.station_id AND d.obs_date BETWEEN r.obs_date - 7 AND r.obs_date - 1 GROUP BY 1, 2
)
SELECT r.station_id, r.obs_date, r.prcp, d.value AS snow_depth, l.depth_date
FROM rain r LEFT JOIN latest l USING (station_id, obs_date) LEFT JOIN depths d ON d.station_id = r.station_id AND d.obs_date = l.depth_date
