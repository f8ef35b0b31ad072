-- Pairs of stations with 365 or more readings in common, nine tenths of them equal.
WITH typed AS (
    SELECT *, CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') AND obs_date NOT LIKE '0000%' THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS d,
           CASE WHEN regexp_full_match(value, '-?[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS v
    FROM observations
),
best AS (
    SELECT station_id, d, element, v, q_flag FROM typed WHERE d IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY station_id, d, element ORDER BY loaded_at DESC, v DESC NULLS LAST) = 1
),
kept AS (
    SELECT station_id, d, element, any_value(v) AS v FROM best
    WHERE element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN') AND v NOT IN (0, 9999, -9999) GROUP BY 1, 2, 3
)
SELECT a.station_id AS station_a, b.station_id AS station_b, count(*) AS shared_readings, count(*) FILTER (a.v = b.v) AS equal_readings
FROM kept a JOIN kept b ON a.d = b.d AND a.element = b.element AND a.station_id < b.station_id
GROUP BY 1, 2 HAVING count(*) >= 365 AND count(*) FILTER (a.v = b.v) >= 0.9 * count(*)
