-- DuckDB cross-check, over the landing tables registered as views.
WITH vals AS (
    SELECT id, CAST(i AS INTEGER) AS topic, topic_distribution[i + 1] AS weight
    FROM (SELECT id, topic_distribution, unnest(range(len(topic_distribution))) AS i FROM topic_mixtures)
),
ranked AS (
    SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY weight DESC, id) - 1 AS INTEGER) AS rank, id, weight
    FROM vals
)
SELECT topic, rank, id, weight FROM ranked WHERE rank < 10
