-- Station IDs reporting data but missing from the station list.
SELECT DISTINCT station_id FROM observations WHERE station_id NOT IN (SELECT station_id FROM stations)
