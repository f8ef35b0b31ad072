-- Per station and calendar month, mean daily TMAX, TMIN and PRCP over all years.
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
v AS (SELECT station_id, CAST(month(obs_date) AS INTEGER) AS month, element, value
      FROM daily WHERE element IN ('TMAX', 'TMIN', 'PRCP') AND value IS NOT NULL)
SELECT station_id, month,
       avg(value) FILTER (WHERE element = 'TMAX') AS tmax_mean,
       avg(value) FILTER (WHERE element = 'TMIN') AS tmin_mean,
       avg(value) FILTER (WHERE element = 'PRCP') AS prcp_mean,
       count(*) FILTER (WHERE element = 'TMAX') AS tmax_days,
       count(*) FILTER (WHERE element = 'TMIN') AS tmin_days,
       count(*) FILTER (WHERE element = 'PRCP') AS prcp_days
FROM v GROUP BY 1, 2
