-- Distinct core and other elements per station.
SELECT station_id, count(DISTINCT element) FILTER (WHERE element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')) AS core_count,
       count(DISTINCT element) FILTER (WHERE element NOT IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')) AS other_count
FROM inventory GROUP BY 1
