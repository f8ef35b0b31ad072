-- The month in which each temperature series shifts against the rest of its country.
WITH typed AS (
    SELECT *, CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') AND obs_date NOT LIKE '0000%' THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS d,
           CASE WHEN regexp_full_match(value, '-?[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS v
    FROM observations
),
best AS (
    SELECT station_id, d, element, v, q_flag FROM typed WHERE d IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY station_id, d, element ORDER BY loaded_at DESC, v DESC NULLS LAST) = 1
),
clean AS (
    SELECT station_id, d AS obs_date, element, any_value(v) AS value, substr(station_id, 1, 2) AS country_code, year(d)::INTEGER AS year
    FROM best WHERE station_id IN (SELECT station_id FROM stations)
    GROUP BY station_id, d, element
    HAVING count(q_flag) = 0 AND any_value(v) IS NOT NULL AND any_value(v) NOT IN (9999, -9999)
       AND NOT (coalesce(element, '') IN ('TMAX', 'TMIN') AND any_value(v) NOT BETWEEN -900 AND 600)
       AND NOT (coalesce(element, '') = 'PRCP' AND any_value(v) NOT BETWEEN 0 AND 20000)
),
monthly AS (
    SELECT station_id, country_code, element, year, month(obs_date) AS m, avg(value) AS mean
    FROM clean WHERE element IN ('TMAX', 'TMIN') GROUP BY 1, 2, 3, 4, 5
),
own AS (SELECT *, mean - avg(mean) OVER (PARTITION BY station_id, element, m) AS a FROM monthly),
rest AS (SELECT *, sum(a) OVER c - a AS others, count(*) OVER c - 1 AS k FROM own WINDOW c AS (PARTITION BY country_code, element, year, m)),
d AS (SELECT station_id, element, make_date(year, m, 1) AS month, a - others / k AS d FROM rest WHERE k > 0),
z AS (
    SELECT *, count(*) OVER s AS n, row_number() OVER (PARTITION BY station_id, element ORDER BY month) AS k,
           (d - avg(d) OVER s) / nullif(stddev_samp(d) OVER s, 0) AS z, max(d) OVER s - min(d) OVER s AS spread
    FROM d WINDOW s AS (PARTITION BY station_id, element)
),
cuts AS (
    SELECT station_id, element, n, k, lead(month) OVER up AS next,
           avg(z) OVER (up ROWS UNBOUNDED PRECEDING) AS z1, avg(z) OVER (up ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS z2,
           avg(d) OVER (up ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) - avg(d) OVER (up ROWS UNBOUNDED PRECEDING) AS shift
    FROM z WHERE n >= 24 AND spread > 1e-9 WINDOW up AS (PARTITION BY station_id, element ORDER BY month)
)
SELECT station_id, element, n AS months, next AS break_month, k * z1 * z1 + (n - k) * z2 * z2 AS statistic, shift FROM cuts WHERE k < n
QUALIFY row_number() OVER (PARTITION BY station_id, element ORDER BY round(k * z1 * z1 + (n - k) * z2 * z2, 9) DESC, k) = 1
