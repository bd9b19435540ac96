-- DuckDB cross-check, over the landing tables registered as views.
WITH sample AS (
    SELECT id, topic_distribution FROM topic_mixtures WHERE CAST(('0x' || substr(md5('1234:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.3
),
vals AS (
    SELECT id, CAST(i AS INTEGER) AS topic, topic_distribution[i + 1] AS w
    FROM (SELECT id, topic_distribution, unnest(range(len(topic_distribution))) AS i FROM sample)
),
q AS (
    SELECT topic, count(*) AS n, quantile_cont(w, 0.25) AS q1, quantile_cont(w, 0.5) AS median, quantile_cont(w, 0.75) AS q3
    FROM vals GROUP BY topic
),
f AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q
),
box AS (
    SELECT f.topic, CAST(f.n AS BIGINT) AS n, f.q1, f.median, f.q3,
           least(min(CASE WHEN vals.w >= f.lf THEN vals.w END), f.q1) AS whisker_lo,
           greatest(max(CASE WHEN vals.w <= f.hf THEN vals.w END), f.q3) AS whisker_hi
    FROM f JOIN vals USING (topic)
    GROUP BY f.topic, f.n, f.q1, f.median, f.q3
)
SELECT topic, n, q1, median, q3, whisker_lo, whisker_hi FROM box
