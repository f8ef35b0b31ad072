-- Yearly climate indices per station over the quality-controlled values.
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
wide AS (
    SELECT station_id, year, CASE WHEN element = 'TMAX' THEN value END AS x, CASE WHEN element = 'TMIN' THEN value END AS n,
           CASE WHEN element = 'PRCP' THEN value END AS p
    FROM clean WHERE element IN ('TMAX', 'TMIN', 'PRCP')
)
SELECT station_id, year, count(x) AS tmax_days, count(n) AS tmin_days, count(p) AS prcp_days,
       sum((n < 0)::INT)::BIGINT AS frost_days, sum((n > 200)::INT)::BIGINT AS tropical_nights, sum((x < 0)::INT)::BIGINT AS ice_days,
       sum((x > 250)::INT)::BIGINT AS summer_days, sum((p >= 10)::INT)::BIGINT AS wet_days,
       sum(CASE WHEN p >= 10 THEN p WHEN p IS NOT NULL THEN 0 END)::BIGINT AS prcp_total, max(p) AS prcp_max
FROM wide GROUP BY 1, 2
