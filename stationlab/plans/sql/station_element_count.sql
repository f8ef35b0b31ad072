-- Distinct elements per station, most first.
SELECT station_id, count(DISTINCT element) AS element_count FROM inventory GROUP BY 1 ORDER BY element_count DESC, station_id
