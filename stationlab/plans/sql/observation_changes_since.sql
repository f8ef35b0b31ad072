-- Keys whose current value differs from that of the rows landed before 2011.
WITH typed AS (
    SELECT *, CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') AND obs_date NOT LIKE '0000%' THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS d,
           CASE WHEN regexp_full_match(value, '-?[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS v
    FROM observations
),
ranked AS (SELECT * FROM typed WHERE d IS NOT NULL),
old AS (
    SELECT station_id, d, element, v FROM ranked WHERE loaded_at < TIMESTAMPTZ '2011-01-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY station_id, d, element ORDER BY loaded_at DESC, v DESC NULLS LAST) = 1
),
new AS (
    SELECT station_id, d, element, v, loaded_at FROM ranked
    QUALIFY row_number() OVER (PARTITION BY station_id, d, element ORDER BY loaded_at DESC, v DESC NULLS LAST) = 1
)
SELECT n.station_id, n.d AS obs_date, n.element, CASE WHEN o.d IS NULL THEN 'added' ELSE 'revised' END AS change,
       o.v AS old_value, n.v AS new_value, n.loaded_at
FROM new n LEFT JOIN old o ON n.station_id IS NOT DISTINCT FROM o.station_id AND n.d = o.d AND n.element IS NOT DISTINCT FROM o.element
WHERE o.d IS NULL OR o.v IS DISTINCT FROM n.v
