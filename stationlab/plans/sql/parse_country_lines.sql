-- Code and name per line of the countries file.
SELECT trim(substr(line, 1, 2)) AS country_code, trim(substr(line, 4, 47)) AS country_name FROM country_lines
