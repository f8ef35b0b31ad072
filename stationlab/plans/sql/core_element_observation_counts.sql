-- Rows with a valid date per core element, most first.
SELECT element, count(*) AS n FROM observations
WHERE element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN') AND (CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') AND obs_date NOT LIKE '0000%' THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END) IS NOT NULL
GROUP BY 1 ORDER BY n DESC, element
