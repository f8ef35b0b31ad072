-- Share of days per year a station reported each element.
WITH t AS (SELECT DISTINCT station_id, CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') AND obs_date NOT LIKE '0000%' THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS d, element FROM observations),
c AS (SELECT station_id, CAST(year(d) AS INTEGER) AS year, element, count(*) AS days_reported
      FROM t WHERE d IS NOT NULL GROUP BY 1, 2, 3)
SELECT station_id, year, element, days_reported,
       CAST(CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 366 ELSE 365 END AS INTEGER) AS days_in_year,
       days_reported / CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 366 ELSE 365 END AS completeness
FROM c
