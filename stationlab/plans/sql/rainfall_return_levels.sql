-- Daily rainfall expected once in 10 and in 50 years, by a Gumbel distribution of yearly maxima.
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
yearly AS (SELECT station_id, year, max(value) AS x FROM clean WHERE element = 'PRCP' GROUP BY 1, 2 HAVING count(*) >= 300),
ranked AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY x) AS i FROM yearly),
moments AS (
    SELECT station_id, count(*) AS n, avg(x) AS b0, sum((i - 1) * x)::DOUBLE / (count(*) * (count(*) - 1)) AS b1
    FROM ranked GROUP BY 1 HAVING count(*) >= 10
),
fitted AS (SELECT *, (2 * b1 - b0) / ln(2) AS s, b0 - 0.5772156649 * (2 * b1 - b0) / ln(2) AS u FROM moments)
SELECT station_id, n AS years, u - s * ln(-ln(1 - 1 / 10.0::DOUBLE)) AS level_10, u - s * ln(-ln(1 - 1 / 50.0::DOUBLE)) AS level_50 FROM fitted
