-- Dataset, file name, year of yearly files, and size per archive file.
WITH catalog AS (
    SELECT path, string_split(path, '/')[2] AS dataset, string_split(path, '/')[-1] AS file_name,
           CASE WHEN regexp_full_match(string_split(path, '/')[-1], '[0-9]{4}\.csv\.gz')
                THEN CAST(substr(string_split(path, '/')[-1], 1, 4) AS INTEGER) END AS year,
           bytes
    FROM archive_files
)
SELECT * FROM catalog
