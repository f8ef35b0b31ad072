-- Stations north of, south of and on the equator.
SELECT count(*) FILTER (WHERE latitude > 0) AS north, count(*) FILTER (WHERE latitude < 0) AS south,
       count(*) FILTER (WHERE latitude = 0) AS equator FROM stations
