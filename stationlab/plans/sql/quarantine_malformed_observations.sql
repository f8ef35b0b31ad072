-- Rows whose date or value cannot be typed, with the reason.
SELECT *, CASE WHEN (CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') AND obs_date NOT LIKE '0000%' THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END) IS NULL THEN 'bad_date' ELSE 'bad_value' END AS reason
FROM observations
WHERE (CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') AND obs_date NOT LIKE '0000%' THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END) IS NULL OR NOT coalesce(regexp_full_match(value, '-?[0-9]+'), false)
