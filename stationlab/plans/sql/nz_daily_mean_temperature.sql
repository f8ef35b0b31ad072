-- Mean New Zealand TMIN and TMAX per day.
WITH extract AS (
    SELECT station_id, CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') AND obs_date NOT LIKE '0000%' THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS obs_date, element, CASE WHEN regexp_full_match(value, '-?[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS value, m_flag, q_flag, s_flag, obs_time
    FROM observations WHERE station_id LIKE 'NZ%' AND element IN ('TMIN', 'TMAX')
)
SELECT obs_date, element, avg(value) AS avg_value FROM extract WHERE obs_date IS NOT NULL GROUP BY 1, 2
