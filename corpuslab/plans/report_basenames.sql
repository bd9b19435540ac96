-- DuckDB cross-check, over the landing tables registered as views.
WITH named AS (
    SELECT file_path, regexp_extract(file_path, '[^/]*$') AS file_name FROM (SELECT DISTINCT file_path FROM report_lines)
)
SELECT file_path, file_name, CAST(count(*) OVER (PARTITION BY file_name) AS BIGINT) AS paths_sharing_name
FROM named
