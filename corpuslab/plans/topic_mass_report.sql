-- DuckDB cross-check, over the landing tables registered as views.
WITH sample AS (
    SELECT id, topic_distribution FROM topic_mixtures WHERE CAST(('0x' || substr(md5('1234:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.3
),
vals AS (
    SELECT id, CAST(i AS INTEGER) AS topic, topic_distribution[i + 1] AS w
    FROM (SELECT id, topic_distribution, unnest(range(len(topic_distribution))) AS i FROM sample)
),
topics AS (
    SELECT CAST(range AS INTEGER) AS topic FROM range(12)
)
SELECT topics.topic, coalesce(sum(vals.w), 0.0) AS mass, (SELECT CAST(count(*) AS BIGINT) FROM sample) AS n_docs
FROM topics LEFT JOIN vals USING (topic) GROUP BY topics.topic
