-- Code and name per line of the states file.
SELECT trim(substr(line, 1, 2)) AS state_code, trim(substr(line, 4, 47)) AS state_name FROM state_lines
