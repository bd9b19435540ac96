-- DuckDB cross-check, over the landing tables registered as views.
WITH fields AS (
    SELECT line, string_split(regexp_replace(coalesce(line, ''), '\t+$', ''), chr(9)) AS f FROM term_count_lines
),
split AS (
    SELECT line, f,
           CASE WHEN len(f) = 2 THEN string_split(f[1], ':') END AS k,
           CASE WHEN len(f) = 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS c
    FROM fields
),
checked AS (
    SELECT line, coalesce(len(f) = 2 AND len(k) = 2 AND c IS NOT NULL, false) AS valid, k, c FROM split
),
parsed AS (
    SELECT line, valid,
           CASE WHEN valid THEN k[1] END AS doc,
           CASE WHEN valid THEN k[2] END AS term,
           CASE WHEN valid THEN CAST(c AS BIGINT) END AS tf
    FROM checked
),
summed AS (
    SELECT doc, term, CAST(sum(tf) AS BIGINT) AS tf FROM parsed WHERE valid GROUP BY doc, term
)
SELECT line, valid, doc, term, tf FROM parsed
