-- Rows per source flag and the flag's share, per country and decade of valid-dated rows.
WITH t AS (
    SELECT substr(station_id, 1, 2) AS country_code,
           CAST(floor(year(CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') AND obs_date NOT LIKE '0000%' THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END) / 10) * 10 AS INTEGER) AS decade,
           s_flag
    FROM observations
),
c AS (SELECT country_code, decade, s_flag, count(*) AS n FROM t WHERE decade IS NOT NULL GROUP BY 1, 2, 3)
SELECT country_code, decade, s_flag, n, n / sum(n) OVER (PARTITION BY country_code, decade) AS share FROM c
