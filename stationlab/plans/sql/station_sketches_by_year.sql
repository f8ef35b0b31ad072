-- Distinct stations per country in each 30-year period that starts in 1871, 1881, ... 1991.
-- The sketches are exact for the few hundred stations that a small archive has.
WITH reported AS (
    SELECT DISTINCT station_id, year(try_strptime(obs_date, '%Y%m%d')) AS year
    FROM observations WHERE regexp_full_match(obs_date, '[0-9]{8}')
)
SELECT substr(station_id, 1, 2) AS country_code, first_year::INTEGER AS first_year,
       (first_year + 29)::INTEGER AS last_year, count(DISTINCT station_id) AS stations_est
FROM reported JOIN range(1871, 2000, 10) AS periods(first_year) ON year BETWEEN first_year AND first_year + 29
GROUP BY ALL
