-- Stations per country code with the country name.
WITH countries AS (
    SELECT trim(substr(line, 1, 2)) AS country_code, min(trim(substr(line, 4, 47))) AS country_name
    FROM country_lines GROUP BY 1
),
per_country AS (
    SELECT substr(station_id, 1, 2) AS country_code, count(*) AS n FROM stations GROUP BY 1
),
named AS (
    SELECT p.country_code, p.n, c.country_name FROM per_country p LEFT JOIN countries c USING (country_code)
)
SELECT country_code, n, country_name FROM named
