-- Stations measuring all five core elements.
SELECT station_id, count(DISTINCT element) AS core_count FROM inventory WHERE element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN') GROUP BY 1 HAVING count(DISTINCT element) = 5
