-- HDFS blocks per archive file and their mean size, rounded down.
SELECT path, string_split(path, '/')[-1] AS file_name,
       CAST((bytes + 134217727) // 134217728 AS BIGINT) AS blocks,
       CASE WHEN bytes > 0 THEN CAST(bytes // ((bytes + 134217727) // 134217728) AS BIGINT) END AS avg_block_bytes
FROM archive_files
