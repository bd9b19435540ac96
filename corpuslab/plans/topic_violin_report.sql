-- DuckDB cross-check, over the landing tables registered as views.
WITH sample AS (
    SELECT id, topic_distribution FROM topic_mixtures WHERE CAST(('0x' || substr(md5('1234:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.8
),
vals AS (
    SELECT id, CAST(i AS INTEGER) AS topic, topic_distribution[i + 1] AS w
    FROM (SELECT id, topic_distribution, unnest(range(len(topic_distribution))) AS i FROM sample)
),
st AS (
    SELECT topic, count(*) AS n, stddev_samp(w) AS s, min(w) AS mn, max(w) AS mx
    FROM vals GROUP BY topic
),
bw AS (
    SELECT topic, n, s * pow(n, -0.2) AS h, mn, mx FROM st WHERE n >= 2 AND s > 0
),
grid AS (
    SELECT topic, n, h, mn, mx, a, (b - a) / 99 AS step FROM (SELECT *, mn - 2 * h AS a, mx + 2 * h AS b FROM bw)
),
pts AS (
    SELECT CAST(range AS INTEGER) AS j FROM range(100)
)
SELECT grid.topic, pts.j AS grid_index, grid.a + pts.j * grid.step AS x,
       sum(exp(-pow(((grid.a + pts.j * grid.step) - vals.w) / grid.h, 2) / 2)) / (grid.n * grid.h * sqrt(2 * pi())) AS density
FROM pts CROSS JOIN grid JOIN vals ON vals.topic = grid.topic
GROUP BY grid.topic, pts.j, grid.a, grid.step, grid.n, grid.h
