-- Station-days above the station's own 90th percentile of the calendar month.
WITH typed AS (
    SELECT *, CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') AND obs_date NOT LIKE '0000%' THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS d,
           CASE WHEN regexp_full_match(value, '-?[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS v
    FROM observations
),
daily AS (
    SELECT station_id, d, element, v FROM typed WHERE d IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, d, element ORDER BY loaded_at DESC, v DESC NULLS LAST) = 1
),
judged AS (
    SELECT station_id, year(d) AS y,
           v * 10 > round(10 * quantile_cont(v, 0.9) OVER (PARTITION BY station_id, month(d))) AS extreme
    FROM daily WHERE element = 'TMAX' AND v IS NOT NULL
)
SELECT substr(station_id, 1, 2) AS country_code, y AS year, count(*) AS station_days, count(*) FILTER (extreme) AS extreme_days
FROM judged GROUP BY 1, 2
