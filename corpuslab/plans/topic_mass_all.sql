-- DuckDB cross-check, over the landing tables registered as views.
WITH vals AS (
    SELECT CAST(i AS INTEGER) AS topic, topic_distribution[i + 1] AS w
    FROM (SELECT topic_distribution, unnest(range(len(topic_distribution))) AS i FROM topic_mixtures)
),
topics AS (
    SELECT CAST(range AS INTEGER) AS topic FROM range(12)
)
SELECT topics.topic, coalesce(sum(vals.w), 0.0) AS mass
FROM topics LEFT JOIN vals USING (topic) GROUP BY topics.topic
