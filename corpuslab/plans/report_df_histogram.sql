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
bounds AS (
    SELECT CAST(min(document_count) AS DOUBLE) AS mn, CAST(max(document_count) AS DOUBLE) AS mx FROM stats
),
edges AS (
    SELECT CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo0,
           (CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END - CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END) / 20 AS width
    FROM bounds
),
binned AS (
    SELECT least(CAST(floor((CAST(document_count AS DOUBLE) - lo0) / width) AS INTEGER), 19) AS bin
    FROM stats CROSS JOIN edges
),
bins AS (
    SELECT CAST(range AS INTEGER) AS bin FROM range(20)
)
SELECT bins.bin, lo0 + bins.bin * width AS lo, lo0 + bins.bin * width + width AS hi,
       CAST(count(binned.bin) AS BIGINT) AS n
FROM bins CROSS JOIN edges LEFT JOIN binned ON binned.bin = bins.bin
GROUP BY bins.bin, lo0, width
ORDER BY bins.bin
