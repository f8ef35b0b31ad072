-- The first ten lines of the countries file, unparsed.
SELECT line_no, line FROM country_lines ORDER BY line_no LIMIT 10
