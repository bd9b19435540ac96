-- DuckDB cross-check, over the landing tables registered as views.
WITH latest AS (
    SELECT file_path, size_bytes, modified_at, landed_at, deliveries FROM (
        SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC, modified_at DESC, size_bytes DESC) AS rn,
               count(*) OVER (PARTITION BY file_path) AS deliveries
        FROM (SELECT DISTINCT file_path, size_bytes, modified_at, landed_at FROM report_files)
    ) WHERE rn = 1
)
SELECT file_path, size_bytes, CAST(modified_at AS TIMESTAMP) AS modified_at, CAST(landed_at AS TIMESTAMP) AS landed_at,
       CAST(deliveries AS BIGINT) AS deliveries
FROM latest
