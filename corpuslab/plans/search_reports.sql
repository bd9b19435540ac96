-- DuckDB cross-check: the ten texts closest to three word searches by the cosine of their weights.
WITH searches AS (SELECT unnest(['cash flow', 'Goodwill impairment', 'net_profit 2023']) AS search),
tokens AS (SELECT file_path, unnest(regexp_extract_all(coalesce(text, ''), '[A-Za-z0-9_]+')) AS word FROM report_texts),
counts AS (SELECT file_path, lower(word) AS term, count(*) AS tf FROM tokens GROUP BY ALL),
idf AS (SELECT term, ln((SELECT count(*) FROM report_texts) / count(*)) AS idf FROM counts GROUP BY term),
weights AS (SELECT file_path, term, tf * idf AS w FROM counts JOIN idf USING (term)),
lengths AS (SELECT file_path, sqrt(sum(w * w)) AS length FROM weights GROUP BY file_path),
asked AS (SELECT search, unnest(regexp_extract_all(search, '[A-Za-z0-9_]+')) AS word FROM searches),
queries AS (SELECT search, term, count(*) * any_value(idf) AS q FROM asked JOIN idf ON term = lower(word) GROUP BY ALL),
asked_lengths AS (SELECT search, sqrt(sum(q * q)) AS asked_length FROM queries GROUP BY search),
scores AS (
    SELECT search, file_path, sum(q * w) / any_value(length * asked_length) AS score
    FROM queries JOIN weights USING (term) JOIN lengths USING (file_path) JOIN asked_lengths USING (search)
    WHERE q * w > 0 GROUP BY search, file_path
)
SELECT search, CAST(row_number() OVER (PARTITION BY search ORDER BY round(score, 9) DESC, file_path) - 1 AS INTEGER) AS rank, file_path, score
FROM scores QUALIFY rank < 10
