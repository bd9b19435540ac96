-- DuckDB cross-check, over the landing tables registered as views.
-- Word tokens: maximal runs of ASCII letters, digits and underscore, lower-cased.
WITH pairs AS (
    SELECT DISTINCT file_path, term FROM (
        SELECT file_path, unnest(list_transform(regexp_extract_all(coalesce(line, ''), '[A-Za-z0-9_]+'), lambda w: lower(w))) AS term FROM report_lines
    )
)
SELECT term, CAST(count(*) AS BIGINT) AS document_count FROM pairs GROUP BY term
