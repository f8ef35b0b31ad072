-- Rows delivered more than once, identical in every column.
SELECT station_id, obs_date, element, value, m_flag, q_flag, s_flag, obs_time, source_file, loaded_at,
       count(*) AS copies
FROM observations GROUP BY ALL HAVING count(*) > 1
