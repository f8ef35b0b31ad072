-- The largest number of stations in one country.
SELECT max(n) AS max_n FROM (SELECT substr(station_id, 1, 2) AS cc, count(*) AS n FROM stations GROUP BY 1)
