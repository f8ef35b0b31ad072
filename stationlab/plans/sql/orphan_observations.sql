-- Observation rows whose station is not in the station list.
SELECT * FROM observations WHERE station_id NOT IN (SELECT station_id FROM stations)
