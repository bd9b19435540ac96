-- DuckDB cross-check, over the landing tables registered as views.
WITH terms AS (
    SELECT model, topic, CAST(i AS INTEGER) AS rank, term_indices[i + 1] AS term_index, term_weights[i + 1] AS weight
    FROM (SELECT model, topic, term_indices, term_weights, unnest(range(len(term_indices))) AS i
          FROM (SELECT DISTINCT ON (model, topic) * FROM topic_model_terms))
),
st AS (
    SELECT model, count(*) AS n, stddev_samp(weight) AS s, min(weight) AS mn, max(weight) AS mx
    FROM terms GROUP BY model
),
bw AS (
    SELECT model, n, s * pow(n, -0.2) AS h, mn, mx FROM st WHERE n >= 2 AND s > 0
),
grid AS (
    SELECT model, n, h, mn, mx, a, (b - a) / 99 AS step FROM (SELECT *, mn - 2 * h AS a, mx + 2 * h AS b FROM bw)
),
pts AS (
    SELECT CAST(range AS INTEGER) AS j FROM range(100)
)
SELECT grid.model, pts.j AS grid_index, grid.a + pts.j * grid.step AS x,
       sum(exp(-pow(((grid.a + pts.j * grid.step) - terms.weight) / grid.h, 2) / 2)) / (grid.n * grid.h * sqrt(2 * pi())) AS density
FROM pts CROSS JOIN grid JOIN terms ON terms.model = grid.model
GROUP BY grid.model, pts.j, grid.a, grid.step, grid.n, grid.h
