-- Distinct stations of the 1000-row sample and how many are unknown.
WITH sample AS (
    SELECT * FROM observations
    ORDER BY station_id ASC NULLS FIRST, obs_date ASC NULLS FIRST, element ASC NULLS FIRST,
             loaded_at ASC NULLS FIRST, value ASC NULLS FIRST
    LIMIT 1000
),
d AS (SELECT DISTINCT station_id FROM sample)
SELECT count(*) AS stations,
       count(*) FILTER (WHERE station_id NOT IN (SELECT station_id FROM stations)) AS unknown
FROM d
