-- Per station and core element, record high and low daily values and their first days.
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
v AS (SELECT station_id, element, obs_date, value FROM daily WHERE element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN') AND value IS NOT NULL),
a AS (SELECT station_id, element, max(value) AS max_value, min(value) AS min_value, count(*) AS days
      FROM v GROUP BY 1, 2),
hi AS (SELECT v.station_id, v.element, min(v.obs_date) AS max_date FROM v JOIN a
       ON v.station_id = a.station_id AND v.element = a.element AND v.value = a.max_value GROUP BY 1, 2),
lo AS (SELECT v.station_id, v.element, min(v.obs_date) AS min_date FROM v JOIN a
       ON v.station_id = a.station_id AND v.element = a.element AND v.value = a.min_value GROUP BY 1, 2)
SELECT a.station_id, a.element, a.max_value, hi.max_date, a.min_value, lo.min_date, a.days
FROM a JOIN hi ON a.station_id = hi.station_id AND a.element = hi.element
       JOIN lo ON a.station_id = lo.station_id AND a.element = lo.element
