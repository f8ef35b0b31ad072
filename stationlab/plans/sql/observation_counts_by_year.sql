-- Rows per valid-date year and in total.
SELECT CAST(year(d) AS INTEGER) AS year, false AS is_total, count(*) AS n
FROM (SELECT CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') AND obs_date NOT LIKE '0000%' THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS d FROM observations) WHERE d IS NOT NULL GROUP BY 1
UNION ALL SELECT CAST(NULL AS INTEGER), true, count(*) FROM observations
