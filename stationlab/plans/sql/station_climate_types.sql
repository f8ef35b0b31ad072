-- Köppen-Geiger climate of each station with means for all calendar months.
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
means AS (
    SELECT station_id, month(obs_date) AS m, avg(value) FILTER (element = 'TMAX') AS x, avg(value) FILTER (element = 'TMIN') AS n,
           avg(value) FILTER (element = 'PRCP') AS r
    FROM clean GROUP BY 1, 2
),
months AS (
    SELECT station_id, m, (x + n) / 20 AS t, r / 10 * day(last_day(make_date(2001, m, 1))) AS p, m BETWEEN 4 AND 9 AS april
    FROM means WHERE x IS NOT NULL AND n IS NOT NULL AND r IS NOT NULL
),
halves AS (SELECT station_id, april, sum(t) AS t, sum(p) AS p, min(p) AS driest, max(p) AS wettest FROM months GROUP BY 1, 2),
summers AS (
    SELECT a.station_id, CASE WHEN a.t >= o.t THEN a ELSE o END AS s, CASE WHEN a.t >= o.t THEN o ELSE a END AS w
    FROM halves a JOIN halves o ON a.station_id = o.station_id AND a.april AND NOT o.april
),
facts AS (
    SELECT station_id, avg(t) AS tann, sum(p) AS pann, min(t) AS coldest, max(t) AS hottest, min(p) AS driest, count(*) FILTER (t > 10) AS warm
    FROM months GROUP BY 1 HAVING count(*) = 12
),
limits AS (
    SELECT *, 2 * tann + CASE WHEN s.p > 0.7 * pann THEN 28 WHEN w.p > 0.7 * pann THEN 0 ELSE 14 END AS r FROM facts JOIN summers USING (station_id)
)
SELECT station_id, tann, pann, CASE
    WHEN pann < 10 * r THEN 'B' || CASE WHEN pann < 5 * r THEN 'W' ELSE 'S' END || CASE WHEN tann >= 18 THEN 'h' ELSE 'k' END
    WHEN coldest >= 18 THEN 'A' || CASE WHEN driest >= 60 THEN 'f' WHEN driest >= 100 - pann / 25 THEN 'm' ELSE 'w' END
    WHEN hottest <= 10 THEN 'E' || CASE WHEN hottest > 0 THEN 'T' ELSE 'F' END
    ELSE CASE WHEN coldest > 0 THEN 'C' ELSE 'D' END
        || CASE WHEN s.driest < 40 AND s.driest < w.wettest / 3 THEN 's' WHEN w.driest < s.wettest / 10 THEN 'w' ELSE 'f' END
        || CASE WHEN hottest >= 22 THEN 'a' WHEN warm >= 4 THEN 'b' WHEN coldest < -38 THEN 'd' ELSE 'c' END
    END AS climate
FROM limits
