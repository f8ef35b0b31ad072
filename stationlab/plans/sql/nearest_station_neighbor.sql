-- Nearest other station of every station with coordinates (exhaustive check).
WITH p AS (SELECT station_id, latitude, longitude FROM stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (SELECT a.station_id, b.station_id AS neighbor_id,
             2 * 6371.0 * asin(CASE WHEN sqrt(pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)) > 1 THEN 1.0 ELSE sqrt(pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)) END) AS dist
      FROM p a JOIN p b ON a.station_id <> b.station_id)
SELECT station_id, neighbor_id, round(dist, 2) AS distance_km FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY dist, neighbor_id) AS r FROM d
) WHERE r = 1
