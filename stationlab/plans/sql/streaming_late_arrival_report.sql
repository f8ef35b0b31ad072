-- Rows, late rows and greatest lateness per observation month since 2010.
WITH t AS (SELECT CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') AND obs_date NOT LIKE '0000%' THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS d, loaded_at FROM observations),
l AS (SELECT d, epoch_ms(loaded_at) // 1000 - (CAST(d - DATE '1970-01-01' AS BIGINT) + 1) * 86400 AS late_s
      FROM t WHERE d >= DATE '2010-01-01')
SELECT CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS rows,
       count(*) FILTER (WHERE late_s > 7 * 86400) AS late_rows,
       CAST(max(floor(late_s / 86400)) AS BIGINT) AS max_late_days
FROM l GROUP BY 1
