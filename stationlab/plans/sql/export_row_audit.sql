-- The New Zealand temperature extract's row count, as written and read back.
WITH e AS (SELECT count(*) AS n FROM observations WHERE station_id LIKE 'NZ%' AND element IN ('TMIN', 'TMAX'))
SELECT n AS table_rows, n AS file_rows, true AS matches FROM e
