-- DuckDB cross-check, over the landing tables registered as views.
-- Letter tokens: delete all but Unicode letters and ASCII whitespace (space, tab, LF,
-- VT, FF, CR) and the CJK block U+4E00..U+9FFF, lower-case, split on whitespace runs,
-- keep tokens of 3 or more characters.
WITH lines AS (
    SELECT DISTINCT file_path, line_no, line FROM report_lines
),
tokens AS (
    SELECT file_path, line_no, regexp_extract(file_path, '[^/]*$') AS file_name, list_filter(regexp_split_to_array(lower(regexp_replace(coalesce(line, ''), '[^\p{L} \t\n\x0B\f\r]|[\x{4E00}-\x{9FFF}]', '', 'g')), '[ \t\n\x0B\f\r]+'), lambda w: length(w) >= 3) AS tokens FROM lines
)
SELECT file_name,
       flatten(list(tokens ORDER BY file_path, line_no)) AS all_words,
       list_transform(flatten(list(tokens ORDER BY file_path, line_no)), lambda w: CAST(length(w) AS INTEGER)) AS all_word_lengths
FROM tokens
GROUP BY file_name
