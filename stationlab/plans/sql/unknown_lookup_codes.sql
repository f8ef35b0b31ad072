-- Stations whose country or state code is not in the lookup files.
WITH countries AS (
    SELECT trim(substr(line, 1, 2)) AS country_code, min(trim(substr(line, 4, 47))) AS country_name
    FROM country_lines GROUP BY 1
),
states AS (
    SELECT trim(substr(line, 1, 2)) AS state_code, min(trim(substr(line, 4, 47))) AS state_name
    FROM state_lines GROUP BY 1
),
p AS (
    SELECT station_id,
           CASE WHEN substr(station_id, 1, 2) NOT IN (SELECT country_code FROM countries) THEN 'country'
                WHEN station_id LIKE 'US%' AND state_code <> ''
                     AND state_code NOT IN (SELECT state_code FROM states) THEN 'state' END AS problem
    FROM stations
)
SELECT station_id, problem FROM p WHERE problem IS NOT NULL
