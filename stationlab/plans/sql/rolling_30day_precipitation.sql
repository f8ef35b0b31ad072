-- Trailing 30-day PRCP total and reporting days per station-day.
WITH typed AS (
    SELECT station_id, CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') AND obs_date NOT LIKE '0000%' THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS obs_date, element, CASE WHEN regexp_full_match(value, '-?[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS value,
           m_flag, q_flag, s_flag, obs_time, loaded_at
    FROM observations
),
daily AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id, obs_date, element
                                     ORDER BY loaded_at DESC, value DESC NULLS LAST,
                                              m_flag DESC NULLS LAST, q_flag DESC NULLS LAST,
                                              s_flag DESC NULLS LAST, obs_time DESC NULLS LAST) AS rn
        FROM typed WHERE obs_date IS NOT NULL
    ) WHERE rn = 1
),
p AS (SELECT station_id, obs_date, value FROM daily WHERE element = 'PRCP' AND value IS NOT NULL)
SELECT station_id, obs_date, value AS prcp, CAST(sum(value) OVER w AS BIGINT) AS prcp_30d, count(value) OVER w AS days_30d
FROM p
WINDOW w AS (PARTITION BY station_id ORDER BY obs_date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
