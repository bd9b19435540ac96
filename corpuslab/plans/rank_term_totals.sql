-- DuckDB cross-check, over the landing tables registered as views.
SELECT CAST(row_number() OVER (ORDER BY document_count DESC, term) - 1 AS BIGINT) AS rank,
       term, total_tf, document_count
FROM term_totals
