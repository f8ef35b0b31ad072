-- Inventory rows per element, most first.
SELECT element, count(*) AS n FROM inventory GROUP BY 1 ORDER BY n DESC, element
