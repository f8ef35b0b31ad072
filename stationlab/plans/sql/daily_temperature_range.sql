-- TMAX, TMIN and their difference from the current daily values.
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
w AS (
    SELECT station_id, obs_date,
           max(value) FILTER (WHERE element = 'TMAX') AS tmax, max(value) FILTER (WHERE element = 'TMIN') AS tmin
    FROM daily WHERE element IN ('TMAX', 'TMIN') GROUP BY 1, 2
)
SELECT station_id, obs_date, tmax, tmin, tmax - tmin AS dtr FROM w WHERE tmax IS NOT NULL AND tmin IS NOT NULL
