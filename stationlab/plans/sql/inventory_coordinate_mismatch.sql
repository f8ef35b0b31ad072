-- Inventory rows whose coordinates disagree with the station list.
WITH inv AS (SELECT DISTINCT station_id, element, latitude, longitude FROM inventory)
SELECT i.station_id, i.element, i.latitude - s.latitude AS d_lat, i.longitude - s.longitude AS d_lon
FROM inv i JOIN stations s ON i.station_id = s.station_id
WHERE s.latitude IS NULL OR s.longitude IS NULL
   OR abs(i.latitude - s.latitude) > 0.001 OR abs(i.longitude - s.longitude) > 0.001
