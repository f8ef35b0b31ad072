-- Station-days with exactly one TMIN row and no TMAX row.
WITH t AS (SELECT station_id, CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') AND obs_date NOT LIKE '0000%' THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS d, element FROM observations WHERE element IN ('TMIN', 'TMAX')),
unpaired AS (
    SELECT station_id, d AS obs_date FROM t WHERE d IS NOT NULL GROUP BY 1, 2
    HAVING count(*) FILTER (WHERE element = 'TMIN') = 1 AND count(*) FILTER (WHERE element = 'TMAX') = 0
)
SELECT * FROM unpaired
