-- DuckDB cross-check, over the landing tables registered as views.
-- Draw: first 8 hex digits of md5('1234:' || id) over 2^32.
SELECT id, topic_distribution FROM topic_mixtures WHERE CAST(('0x' || substr(md5('1234:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.3
