-- DuckDB cross-check, over the landing tables registered as views.
SELECT file_name, CAST(row_number() OVER (ORDER BY file_name) - 1 AS BIGINT) AS id
FROM (SELECT DISTINCT regexp_extract(file_path, '[^/]*$') AS file_name FROM report_lines)
