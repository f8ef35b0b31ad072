-- Longest run of consecutive zero-PRCP days per station and year.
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
p AS (SELECT station_id, obs_date, value, CAST(year(obs_date) AS INTEGER) AS year
      FROM daily WHERE element = 'PRCP' AND value IS NOT NULL),
dry AS (SELECT station_id, year, obs_date,
               obs_date - CAST(row_number() OVER (PARTITION BY station_id, year ORDER BY obs_date) AS INTEGER) AS grp
        FROM p WHERE value = 0),
runs AS (SELECT station_id, year, grp, count(*) AS len, min(obs_date) AS start FROM dry GROUP BY 1, 2, 3),
best AS (SELECT station_id, year, len, start FROM (
            SELECT *, row_number() OVER (PARTITION BY station_id, year ORDER BY len DESC, start) AS r FROM runs
         ) WHERE r = 1),
years AS (SELECT DISTINCT station_id, year FROM p)
SELECT y.station_id, y.year, CAST(coalesce(b.len, 0) AS INTEGER) AS longest, b.start AS run_start
FROM years y LEFT JOIN best b ON y.station_id = b.station_id AND y.year = b.year
