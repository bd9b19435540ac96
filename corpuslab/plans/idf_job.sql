-- DuckDB cross-check, over the landing tables registered as views.
WITH fields AS (
    SELECT string_split(regexp_replace(coalesce(line, ''), '\t+$', ''), chr(9)) AS f FROM doc_freq_lines
),
parsed AS (
    SELECT f[1] AS term,
           CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
                THEN CAST(f[2] AS BIGINT)
                ELSE error('bad document count: ' || f[2]) END AS document_count
    FROM fields WHERE len(f) = 2
)
SELECT term, CASE WHEN document_count < 0 THEN CAST('NaN' AS DOUBLE) ELSE ln(40000.0 / document_count) END AS idf
FROM parsed WHERE document_count <> 0
