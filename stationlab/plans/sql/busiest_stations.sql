-- The ten stations with the most observation rows and their share.
WITH per AS (SELECT station_id, count(*) AS n FROM observations GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, station_id) AS INTEGER) AS rank, station_id, n,
       n / (SELECT count(*) FROM observations) AS share
FROM per ORDER BY n DESC, station_id LIMIT 10
