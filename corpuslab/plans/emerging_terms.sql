-- DuckDB cross-check: terms whose share of a year's documents rose most since the year before.
-- The list literal is Spark's default English stop-word list.
WITH years AS (
    SELECT regexp_extract(file_path, '[^/]*$') AS file_name, CAST(year(make_timestamp(CAST(floor(epoch(max(modified_at))) AS BIGINT) * 1000000)) AS INTEGER) AS year
    FROM report_files GROUP BY 1
),
docs AS (SELECT DISTINCT regexp_extract(file_path, '[^/]*$') AS file_name FROM report_lines),
sizes AS (SELECT year, count(*) AS size FROM docs JOIN years USING (file_name) GROUP BY year),
terms AS (
    SELECT DISTINCT regexp_extract(file_path, '[^/]*$') AS file_name, unnest(regexp_split_to_array(lower(regexp_replace(coalesce(line, ''), '[^\p{L} \t\n\x0B\f\r]|[\x{4E00}-\x{9FFF}]', '', 'g')), '[ \t\n\x0B\f\r]+')) AS term FROM report_lines
),
counts AS (
    SELECT year, term, count(*) AS n FROM terms JOIN years USING (file_name)
    WHERE length(term) >= 3 AND NOT list_contains(['i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours', 'yourself', 'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself', 'it', 'its', 'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which', 'who', 'whom', 'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an', 'the', 'and', 'but', 'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for', 'with', 'about', 'against', 'between', 'into', 'through', 'during', 'before', 'after', 'above', 'below', 'to', 'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over', 'under', 'again', 'further', 'then', 'once', 'here', 'there', 'when', 'where', 'why', 'how', 'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some', 'such', 'no', 'nor', 'not', 'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can', 'will', 'just', 'don', 'should', 'now', 'i''ll', 'you''ll', 'he''ll', 'she''ll', 'we''ll', 'they''ll', 'i''d', 'you''d', 'he''d', 'she''d', 'we''d', 'they''d', 'i''m', 'you''re', 'he''s', 'she''s', 'it''s', 'we''re', 'they''re', 'i''ve', 'we''ve', 'you''ve', 'they''ve', 'isn''t', 'aren''t', 'wasn''t', 'weren''t', 'haven''t', 'hasn''t', 'hadn''t', 'don''t', 'doesn''t', 'didn''t', 'won''t', 'wouldn''t', 'shan''t', 'shouldn''t', 'mustn''t', 'can''t', 'couldn''t', 'cannot', 'could', 'here''s', 'how''s', 'let''s', 'ought', 'that''s', 'there''s', 'what''s', 'when''s', 'where''s', 'who''s', 'why''s', 'would'], term) GROUP BY year, term
),
shares AS (
    SELECT c.year, c.term, c.n, s.size, coalesce(p.n, 0) AS previous, b.size AS previous_size
    FROM counts c JOIN sizes s ON s.year = c.year JOIN sizes b ON b.year = c.year - 1
    LEFT JOIN counts p ON p.year = c.year - 1 AND p.term = c.term
)
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY n * previous_size - previous * size DESC, term) - 1 AS INTEGER) AS rank,
       term, n / size AS share, previous / previous_size AS previous_share
FROM shares WHERE n * previous_size > previous * size QUALIFY rank < 20
