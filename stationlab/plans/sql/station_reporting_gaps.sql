-- Days of each station's active span without a value, as runs of consecutive days.
WITH typed AS (
    SELECT *, CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') AND obs_date NOT LIKE '0000%' THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS d,
           CASE WHEN regexp_full_match(value, '-?[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS v
    FROM observations
),
daily AS (
    SELECT station_id, d, element, v FROM typed WHERE d IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, d, element ORDER BY loaded_at DESC, v DESC NULLS LAST) = 1
),
span AS (
    SELECT station_id, unnest(generate_series(make_date(min(first_year), 1, 1), make_date(max(last_year), 12, 31), INTERVAL 1 DAY))::DATE AS d
    FROM inventory GROUP BY 1
),
series AS (SELECT DISTINCT station_id, element FROM daily WHERE v IS NOT NULL),
missing AS (
    SELECT station_id, element, d FROM series JOIN span USING (station_id)
    ANTI JOIN (SELECT station_id, element, d FROM daily WHERE v IS NOT NULL) USING (station_id, element, d)
),
runs AS (
    SELECT *, date_diff('day', DATE '1970-01-01', d) - row_number() OVER (PARTITION BY station_id, element ORDER BY d) AS run FROM missing
)
SELECT station_id, element, min(d) AS gap_start, max(d) AS gap_end, count(*)::INTEGER AS gap_days
FROM runs GROUP BY station_id, element, run ORDER BY gap_days DESC, station_id, element, gap_start
