-- Sorted distinct elements per station.
SELECT station_id, list_sort(list(DISTINCT element)) AS elements FROM inventory GROUP BY 1
