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
docs AS (
    SELECT DISTINCT regexp_extract(file_path, '[^/]*$') AS file_name FROM report_lines
),
per_doc AS (
    SELECT file_name, sum(tf) AS n_tokens, count(*) AS n_terms FROM counts GROUP BY file_name
)
SELECT docs.file_name, CAST(coalesce(per_doc.n_tokens, 0) AS BIGINT) AS n_tokens, CAST(coalesce(per_doc.n_terms, 0) AS BIGINT) AS n_terms
FROM docs LEFT JOIN per_doc USING (file_name)
