-- The station dimension: names and the inventory profile per station.
WITH countries AS (
    SELECT trim(substr(line, 1, 2)) AS country_code, min(trim(substr(line, 4, 47))) AS country_name
    FROM country_lines GROUP BY 1
),
states AS (
    SELECT trim(substr(line, 1, 2)) AS state_code, min(trim(substr(line, 4, 47))) AS state_name
    FROM state_lines GROUP BY 1
),
profile AS (
    SELECT station_id, min(first_year) AS first_year, max(last_year) AS last_year,
           count(DISTINCT element) AS element_count,
           count(DISTINCT element) FILTER (WHERE element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')) AS core_count,
           count(DISTINCT element) FILTER (WHERE element NOT IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')) AS other_count,
           bool_and(element IN ('TMAX', 'TMIN')) AS only_temp
    FROM inventory GROUP BY station_id
),
enriched AS (
    SELECT s.station_id, substr(s.station_id, 1, 2) AS country_code, c.country_name,
           s.latitude, s.longitude, s.elevation, s.state_code,
           CASE WHEN substr(s.station_id, 1, 2) = 'US' THEN st.state_name END AS state_name,
           s.station_name, s.gsn_flag, s.hcn_crn_flag, s.wmo_id,
           p.first_year, p.last_year, p.element_count, p.core_count, p.other_count,
           CASE WHEN p.core_count = 5 THEN 'Yes' ELSE 'No' END AS five_core,
           CASE WHEN p.only_temp THEN 'Yes' ELSE 'No' END AS only_temp
    FROM stations s
    LEFT JOIN countries c ON substr(s.station_id, 1, 2) = c.country_code
    LEFT JOIN states st ON s.state_code = st.state_code
    LEFT JOIN profile p ON s.station_id = p.station_id
)
SELECT * FROM enriched
