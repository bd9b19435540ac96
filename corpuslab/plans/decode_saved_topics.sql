-- DuckDB cross-check, over the landing tables registered as views.
WITH terms AS (
    SELECT model, topic, CAST(i AS INTEGER) AS rank, term_indices[i + 1] AS term_index, term_weights[i + 1] AS weight
    FROM (SELECT model, topic, term_indices, term_weights, unnest(range(len(term_indices))) AS i
          FROM (SELECT DISTINCT ON (model, topic) * FROM topic_model_terms))
)
SELECT t.model, t.topic, t.rank, t.term_index,
       CASE WHEN v.term IS NULL THEN error('term index not in the vocabulary: ' || t.term_index) ELSE v.term END AS term,
       t.weight
FROM terms t LEFT JOIN vocab_model v ON v.term_index = t.term_index
