-- DuckDB cross-check, over the landing tables registered as views.
SELECT id, topic_distribution[1] AS topic_0, topic_distribution[2] AS topic_1, topic_distribution[3] AS topic_2, topic_distribution[4] AS topic_3, topic_distribution[5] AS topic_4, topic_distribution[6] AS topic_5, topic_distribution[7] AS topic_6, topic_distribution[8] AS topic_7, topic_distribution[9] AS topic_8, topic_distribution[10] AS topic_9, topic_distribution[11] AS topic_10, topic_distribution[12] AS topic_11 FROM topic_mixtures
