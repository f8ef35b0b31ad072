-- First and last inventory year per station.
SELECT station_id, min(first_year) AS first_year, max(last_year) AS last_year FROM inventory GROUP BY 1
