-- DuckDB cross-check, over the landing tables registered as views.
SELECT id, topic_distribution AS weights FROM topic_mixtures
