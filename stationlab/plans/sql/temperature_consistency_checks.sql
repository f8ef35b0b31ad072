-- Temperatures that contradict the station's others: inverted, spike or stuck.
WITH typed AS (
    SELECT *, CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') AND obs_date NOT LIKE '0000%' THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS d,
           CASE WHEN regexp_full_match(value, '-?[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS v
    FROM observations
),
daily AS (
    SELECT station_id, d, element, v FROM typed WHERE d IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, d, element ORDER BY loaded_at DESC, v DESC NULLS LAST) = 1
),
t AS (SELECT * FROM daily WHERE element IN ('TMAX', 'TMIN') AND v IS NOT NULL),
inverted AS (
    SELECT unnest([a.station_id, a.station_id]) AS station_id, unnest([a.d, a.d]) AS obs_date,
           unnest(['TMIN', 'TMAX']) AS element, 'inverted' AS problem, unnest([a.v, b.v]) AS value
    FROM t a JOIN t b ON a.station_id = b.station_id AND a.d = b.d AND a.element = 'TMIN' AND b.element = 'TMAX' AND a.v > b.v
),
spike AS (
    SELECT c.station_id, c.d, c.element, 'spike', c.v
    FROM t c JOIN t p ON p.station_id = c.station_id AND p.element = c.element AND p.d = c.d - 1
             JOIN t n ON n.station_id = c.station_id AND n.element = c.element AND n.d = c.d + 1
    WHERE (c.v - p.v >= 250 AND c.v - n.v >= 250) OR (p.v - c.v >= 250 AND n.v - c.v >= 250)
),
runs AS (
    SELECT *, date_diff('day', DATE '1970-01-01', d) - row_number() OVER (PARTITION BY station_id, element, v ORDER BY d) AS run FROM t
),
stuck AS (
    SELECT station_id, d, element, 'stuck', v FROM runs
    QUALIFY count(*) OVER (PARTITION BY station_id, element, v, run) >= 20
)
SELECT * FROM inverted UNION ALL SELECT * FROM spike UNION ALL SELECT * FROM stuck
