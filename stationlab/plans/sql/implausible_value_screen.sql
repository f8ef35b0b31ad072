-- Temperature and precipitation values outside plausible bounds.
WITH t AS (SELECT station_id, obs_date, element, CASE WHEN regexp_full_match(value, '-?[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS value, source_file, loaded_at
           FROM observations WHERE element IN ('TMAX', 'TMIN', 'PRCP'))
SELECT * FROM t WHERE value IS NOT NULL
  AND ((element IN ('TMAX', 'TMIN') AND value NOT BETWEEN -900 AND 600)
       OR (element = 'PRCP' AND value NOT BETWEEN 0 AND 20000))
