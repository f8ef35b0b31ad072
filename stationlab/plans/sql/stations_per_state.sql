-- US stations per state with the state name.
WITH states AS (
    SELECT trim(substr(line, 1, 2)) AS state_code, min(trim(substr(line, 4, 47))) AS state_name
    FROM state_lines GROUP BY 1
),
c AS (SELECT state_code, count(*) AS n FROM stations WHERE station_id LIKE 'US%' AND state_code <> '' GROUP BY 1)
SELECT c.state_code, c.n, s.state_name FROM c LEFT JOIN states s ON c.state_code = s.state_code
