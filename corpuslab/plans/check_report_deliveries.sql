-- DuckDB cross-check, over the landing tables registered as views.
WITH latest AS (
    SELECT file_path, size_bytes, modified_at, landed_at, deliveries FROM (
        SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC, modified_at DESC, size_bytes DESC) AS rn,
               count(*) OVER (PARTITION BY file_path) AS deliveries
        FROM (SELECT DISTINCT file_path, size_bytes, modified_at, landed_at FROM report_files)
    ) WHERE rn = 1
),
content AS (
    SELECT DISTINCT file_path FROM report_lines
)
SELECT coalesce(l.file_path, c.file_path) AS file_path,
       l.file_path IS NOT NULL AS in_log,
       c.file_path IS NOT NULL AS has_lines,
       l.size_bytes AS latest_size
FROM latest l FULL OUTER JOIN content c ON l.file_path = c.file_path
WHERE (l.file_path IS NULL) <> (c.file_path IS NULL)
