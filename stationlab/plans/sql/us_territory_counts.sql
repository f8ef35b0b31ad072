-- Stations of the United States with its territories, and of the territories.
WITH countries AS (
    SELECT trim(substr(line, 1, 2)) AS country_code, min(trim(substr(line, 4, 47))) AS country_name
    FROM country_lines GROUP BY 1
),
s AS (SELECT substr(station_id, 1, 2) AS cc, c.country_name
      FROM stations LEFT JOIN countries c ON substr(station_id, 1, 2) = c.country_code)
SELECT count(*) FILTER (WHERE contains(country_name, 'United States') OR cc = 'US') AS total,
       count(*) FILTER (WHERE contains(country_name, 'United States') AND cc <> 'US') AS territories
FROM s
