-- DuckDB cross-check: the ten texts closest to each by TF-IDF cosine.
WITH toks AS (
    SELECT file_path, unnest(list_filter(regexp_split_to_array(lower(regexp_replace(coalesce(text, ''), '[^\p{L} \t\n\x0B\f\r]|[\x{4E00}-\x{9FFF}]', '', 'g')), '[ \t\n\x0B\f\r]+'), lambda w: length(w) >= 3)) AS term FROM report_texts
),
counts AS (SELECT file_path, term, count(*) AS tf FROM toks GROUP BY ALL),
vocab AS (
    SELECT term FROM counts GROUP BY term HAVING count(*) BETWEEN 10 AND 1350
    ORDER BY sum(tf) DESC, term LIMIT 3000
),
kept AS (SELECT file_path, term, tf FROM counts SEMI JOIN vocab USING (term) WHERE tf >= 2),
idf AS (SELECT term, ln(((SELECT count(*) FROM report_texts) + 1.0) / (count(*) + 1.0)) AS idf FROM kept GROUP BY term),
cells AS (SELECT file_path, term, tf * idf AS w FROM kept JOIN idf USING (term) WHERE tf * idf > 0),
lengths AS (SELECT file_path, sqrt(sum(w * w)) AS length FROM cells GROUP BY file_path),
pairs AS (
    SELECT a.file_path, b.file_path AS similar_path, sum(a.w * b.w) / (any_value(la.length) * any_value(lb.length)) AS cosine
    FROM cells a JOIN cells b ON a.term = b.term AND a.file_path <> b.file_path
    JOIN lengths la ON la.file_path = a.file_path JOIN lengths lb ON lb.file_path = b.file_path
    GROUP BY a.file_path, b.file_path
)
SELECT file_path, CAST(row_number() OVER (PARTITION BY file_path ORDER BY round(cosine, 9) DESC, similar_path) - 1 AS INTEGER) AS rank,
       similar_path, cosine
FROM pairs QUALIFY rank < 10
