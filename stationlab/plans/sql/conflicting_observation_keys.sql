-- Keys with at least two distinct integer values.
WITH t AS (SELECT station_id, CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') AND obs_date NOT LIKE '0000%' THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS obs_date, element, CASE WHEN regexp_full_match(value, '-?[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS value FROM observations)
SELECT station_id, obs_date, element, count(*) AS n_rows, count(DISTINCT value) AS n_values,
       min(value) AS min_value, max(value) AS max_value
FROM t WHERE obs_date IS NOT NULL GROUP BY 1, 2, 3 HAVING count(DISTINCT value) >= 2
