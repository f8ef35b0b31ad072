-- First and last day with snowfall per station and year.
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
)
SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, min(obs_date) AS first_snow, max(obs_date) AS last_snow,
       count(*) AS snow_days
FROM daily WHERE element = 'SNOW' AND value > 0 GROUP BY 1, 2
