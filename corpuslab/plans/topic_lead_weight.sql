-- DuckDB cross-check, over the landing tables registered as views.
SELECT model, topic, term_indices[1] AS term_index, term_weights[1] AS weight
FROM (SELECT DISTINCT ON (model, topic) * FROM topic_model_terms)
