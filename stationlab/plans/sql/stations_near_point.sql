-- Stations within 100 km of (-41.29, 174.78), nearest first.
WITH d AS (SELECT station_id, station_name, 2 * 6371.0 * asin(CASE WHEN sqrt(pow(sin((radians(latitude) - radians(-41.29)) / 2), 2) + cos(radians(-41.29)) * cos(radians(latitude)) * pow(sin((radians(longitude) - radians(174.78)) / 2), 2)) > 1 THEN 1.0 ELSE sqrt(pow(sin((radians(latitude) - radians(-41.29)) / 2), 2) + cos(radians(-41.29)) * cos(radians(latitude)) * pow(sin((radians(longitude) - radians(174.78)) / 2), 2)) END) AS dist
           FROM stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT station_id, station_name, round(dist, 2) AS distance_km FROM d WHERE dist <= 100 ORDER BY dist, station_id
