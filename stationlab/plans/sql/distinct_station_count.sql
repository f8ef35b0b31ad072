-- Distinct station IDs in observations, in the station list and in both.
SELECT (SELECT count(DISTINCT station_id) FROM observations) AS in_observations,
       (SELECT count(DISTINCT station_id) FROM stations) AS in_stations,
       (SELECT count(DISTINCT station_id) FROM observations
        WHERE station_id IN (SELECT station_id FROM stations)) AS in_both
