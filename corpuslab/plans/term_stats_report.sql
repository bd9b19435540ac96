-- DuckDB cross-check, over the landing tables registered as views.
WITH sample AS (
    SELECT term, total_tf, document_count FROM term_totals
    ORDER BY CAST(('0x' || substr(md5('42:' || CAST(term AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0, term LIMIT 10000
),
bounds AS (
    SELECT CAST(min(document_count) AS DOUBLE) AS mn, CAST(max(document_count) AS DOUBLE) AS mx FROM sample
),
edges AS (
    SELECT CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo0,
           (CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END - CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END) / 20 AS width
    FROM bounds
),
binned AS (
    SELECT least(CAST(floor((CAST(document_count AS DOUBLE) - lo0) / width) AS INTEGER), 19) AS bin
    FROM sample CROSS JOIN edges
),
bins AS (
    SELECT CAST(range AS INTEGER) AS bin FROM range(20)
)
SELECT bins.bin, lo0 + bins.bin * width AS lo, lo0 + bins.bin * width + width AS hi,
       CAST(count(binned.bin) AS BIGINT) AS n
FROM bins CROSS JOIN edges LEFT JOIN binned ON binned.bin = bins.bin
GROUP BY bins.bin, lo0, width
ORDER BY bins.bin
