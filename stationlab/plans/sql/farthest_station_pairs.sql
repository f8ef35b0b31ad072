-- The twenty New Zealand station pairs farthest apart.
WITH nz AS (
    SELECT station_id, station_name, latitude, longitude FROM stations WHERE station_id LIKE 'NZ%'
),
pairs AS (
    SELECT a.station_id AS orig_id, a.station_name AS orig_name, a.latitude AS orig_latitude, a.longitude AS orig_longitude,
           b.station_id AS dest_id, b.station_name AS dest_name, b.latitude AS dest_latitude, b.longitude AS dest_longitude,
           round(2 * 6371.0 * asin(CASE WHEN sqrt(pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)) > 1 THEN 1.0 ELSE sqrt(pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)) END), 2) AS distance_km
    FROM nz a JOIN nz b ON substr(a.station_id, 1, 2) = substr(b.station_id, 1, 2) AND a.station_id <> b.station_id
)
SELECT CAST(row_number() OVER (ORDER BY distance_km DESC, orig_id, dest_id) AS INTEGER) AS rank,
       orig_id, dest_id, distance_km
FROM pairs WHERE distance_km IS NOT NULL ORDER BY distance_km DESC, orig_id, dest_id LIMIT 20
