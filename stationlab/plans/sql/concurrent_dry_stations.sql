-- Stations with a precipitation value and those in a dry spell of 15 days or more, per country and day.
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
    SELECT *, obs_date - (sum((value = 0)::INT) OVER (PARTITION BY station_id ORDER BY obs_date))::INTEGER AS run
    FROM clean WHERE element = 'PRCP'
),
spells AS (SELECT station_id, run, count(*) AS days FROM rain WHERE value = 0 GROUP BY 1, 2)
SELECT country_code, obs_date, count(*) AS stations, count(*) FILTER (value = 0 AND days >= 15) AS dry_stations
FROM rain LEFT JOIN spells USING (station_id, run) GROUP BY 1, 2
