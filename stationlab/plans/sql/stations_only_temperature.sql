-- Stations measuring only TMAX and TMIN.
SELECT station_id FROM inventory GROUP BY 1 HAVING bool_and(element IN ('TMAX', 'TMIN'))
