-- DuckDB cross-check, over the landing tables registered as views.
-- Dominant topic: the lowest-numbered topic holding the largest weight; all-zero mixtures have none.
WITH dominant AS (
    SELECT CAST(list_position(topic_distribution, list_max(topic_distribution)) - 1 AS INTEGER) AS topic
    FROM topic_mixtures WHERE list_max(topic_distribution) > 0
),
counts AS (
    SELECT topic, count(*) AS n FROM dominant GROUP BY topic
),
topics AS (
    SELECT CAST(range AS INTEGER) AS topic FROM range(12)
),
full_counts AS (
    SELECT topics.topic, CAST(coalesce(counts.n, 0) AS BIGINT) AS n_docs FROM topics LEFT JOIN counts USING (topic)
)
SELECT topic, n_docs, n_docs / sum(n_docs) OVER () AS share FROM full_counts
