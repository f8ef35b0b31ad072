-- Rows per element and quality flag with the share of the element.
WITH c AS (SELECT element, q_flag, count(*) AS n FROM observations GROUP BY 1, 2)
SELECT element, q_flag, n, n / sum(n) OVER (PARTITION BY element) AS share FROM c
