-- DuckDB cross-check, over the landing tables registered as views.
-- Letter tokens: delete all but Unicode letters and ASCII whitespace (space, tab, LF,
-- VT, FF, CR) and the CJK block U+4E00..U+9FFF, lower-case, split on whitespace runs,
-- keep tokens of 3 or more characters.
WITH latest AS (
    SELECT file_path, size_bytes, modified_at, landed_at, deliveries FROM (
        SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC, modified_at DESC, size_bytes DESC) AS rn,
               count(*) OVER (PARTITION BY file_path) AS deliveries
        FROM (SELECT DISTINCT file_path, size_bytes, modified_at, landed_at FROM report_files)
    ) WHERE rn = 1
),
lines AS (
    SELECT DISTINCT file_path, line_no, line FROM report_lines
)
SELECT l.file_path, CAST(l.landed_at AS TIMESTAMP) AS landed_at, flatten(list(list_filter(regexp_split_to_array(lower(regexp_replace(coalesce(x.line, ''), '[^\p{L} \t\n\x0B\f\r]|[\x{4E00}-\x{9FFF}]', '', 'g')), '[ \t\n\x0B\f\r]+'), lambda w: length(w) >= 3) ORDER BY x.line_no)) AS all_words
FROM latest l JOIN lines x ON x.file_path = l.file_path
WHERE l.size_bytes > 0
GROUP BY l.file_path, l.landed_at
