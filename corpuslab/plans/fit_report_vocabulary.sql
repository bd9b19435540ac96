-- DuckDB cross-check, over the landing tables registered as views.
-- Letter tokens: delete all but Unicode letters and ASCII whitespace (space, tab, LF,
-- VT, FF, CR) and the CJK block U+4E00..U+9FFF, lower-case, split on whitespace runs,
-- keep tokens of 3 or more characters.
WITH lines AS (
    SELECT DISTINCT file_path, line_no, line FROM report_lines
),
toks AS (
    SELECT regexp_extract(file_path, '[^/]*$') AS file_name, unnest(list_filter(regexp_split_to_array(lower(regexp_replace(coalesce(line, ''), '[^\p{L} \t\n\x0B\f\r]|[\x{4E00}-\x{9FFF}]', '', 'g')), '[ \t\n\x0B\f\r]+'), lambda w: length(w) >= 3)) AS term FROM lines
),
counts AS (
    SELECT file_name, term, CAST(count(*) AS BIGINT) AS tf FROM toks GROUP BY file_name, term
),
stats AS (
    SELECT term, CAST(sum(tf) AS BIGINT) AS total_tf, CAST(count(*) AS BIGINT) AS document_count
    FROM counts GROUP BY term
),
vocab AS (
    SELECT CAST(row_number() OVER (ORDER BY total_tf DESC, term) - 1 AS INTEGER) AS term_index,
           term, total_tf, document_count
    FROM stats WHERE document_count BETWEEN 10 AND 1350
    ORDER BY total_tf DESC, term LIMIT 3000
),
docs AS (
    SELECT DISTINCT regexp_extract(file_path, '[^/]*$') AS file_name FROM report_lines
),
ids AS (
    SELECT file_name, CAST(row_number() OVER (ORDER BY file_name) - 1 AS BIGINT) AS id FROM docs
),
n_docs AS (
    SELECT count(*) AS n FROM docs
),
kept AS (
    SELECT c.file_name, v.term_index, v.term, c.tf FROM counts c JOIN vocab v USING (term) WHERE c.tf >= 2
),
kept_df AS (
    SELECT term_index, count(*) AS d FROM kept GROUP BY term_index
),
idf AS (
    SELECT v.term_index, v.term, CAST(coalesce(k.d, 0) AS BIGINT) AS document_count,
           ln((n_docs.n + 1.0) / (coalesce(k.d, 0) + 1.0)) AS idf
    FROM vocab v LEFT JOIN kept_df k USING (term_index) CROSS JOIN n_docs
),
rows AS (
    SELECT ids.id, kept.file_name, kept.term_index, kept.term, kept.tf, kept.tf * idf.idf AS tfidf
    FROM kept JOIN ids USING (file_name) JOIN idf USING (term_index)
)
SELECT term_index, term, total_tf, document_count FROM vocab
