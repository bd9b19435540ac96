-- DuckDB cross-check, over the landing tables registered as views.
WITH sample AS (
    SELECT term, total_tf, document_count FROM term_totals
    ORDER BY CAST(('0x' || substr(md5('42:' || CAST(term AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0, term LIMIT 10000
),
vals AS (
    SELECT CAST(document_count AS DOUBLE) AS v FROM sample
),
st AS (
    SELECT count(*) AS n, stddev_samp(v) AS s, min(v) AS mn, max(v) AS mx
    FROM vals 
),
bw AS (
    SELECT n, s * pow(n, -0.2) AS h, mn, mx FROM st WHERE n >= 2 AND s > 0
),
grid AS (
    SELECT n, h, mn, mx, a, (b - a) / 199 AS step FROM (SELECT *, mn AS a, mx AS b FROM bw)
),
pts AS (
    SELECT CAST(range AS INTEGER) AS j FROM range(200)
)
SELECT pts.j AS grid_index, grid.a + pts.j * grid.step AS x,
       sum(exp(-pow(((grid.a + pts.j * grid.step) - vals.v) / grid.h, 2) / 2)) / (grid.n * grid.h * sqrt(2 * pi())) AS density,
       sum(exp(-pow(((grid.a + pts.j * grid.step) - vals.v) / grid.h, 2) / 2)) / (grid.n * grid.h * sqrt(2 * pi()))
           * (grid.n * (grid.mx - grid.mn) / 20) AS scaled
FROM pts CROSS JOIN grid CROSS JOIN vals
GROUP BY pts.j, grid.a, grid.step, grid.n, grid.h, grid.mx, grid.mn
