-- DuckDB cross-check, over the landing tables registered as views.
WITH lines AS (
    SELECT DISTINCT file_path, line_no, coalesce(line, '') AS line FROM report_lines
)
SELECT file_path, string_agg(line, chr(10) ORDER BY line_no) AS text, CAST(count(*) AS BIGINT) AS n_lines
FROM lines GROUP BY file_path
