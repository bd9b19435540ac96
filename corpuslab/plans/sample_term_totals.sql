-- DuckDB cross-check, over the landing tables registered as views.
-- Draw: first 8 hex digits of md5('42:' || term) over 2^32.
WITH sample AS (
    SELECT term, total_tf, document_count FROM term_totals
    ORDER BY CAST(('0x' || substr(md5('42:' || CAST(term AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0, term LIMIT 10000
)
SELECT term, total_tf, document_count FROM sample
