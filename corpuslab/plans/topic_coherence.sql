-- DuckDB cross-check: co-occurrence score of every saved topic's listed terms.
WITH toks AS (
    SELECT DISTINCT regexp_extract(file_path, '[^/]*$') AS doc, unnest(list_filter(regexp_split_to_array(lower(regexp_replace(coalesce(line, ''), '[^\p{L} \t\n\x0B\f\r]|[\x{4E00}-\x{9FFF}]', '', 'g')), '[ \t\n\x0B\f\r]+'), lambda w: length(w) >= 3)) AS term FROM report_lines
),
topics AS (SELECT DISTINCT model, topic, term_indices FROM topic_model_terms),
ranked AS (
    SELECT model, topic, rank, term FROM (
        SELECT model, topic, unnest(term_indices) AS term_index, generate_subscripts(term_indices, 1) AS rank FROM topics
    ) JOIN vocab_model USING (term_index)
),
single AS (SELECT model, topic, rank, term, (SELECT count(*) FROM toks t WHERE t.term = r.term) AS d FROM ranked r),
found AS (SELECT model, topic, rank, doc FROM ranked JOIN toks USING (term)),
together AS (
    SELECT a.model, a.topic, a.rank AS light, b.rank AS heavy, count(*) AS d
    FROM found a JOIN found b ON a.model = b.model AND a.topic = b.topic AND a.doc = b.doc AND b.rank < a.rank GROUP BY ALL
),
scores AS (
    SELECT a.model, a.topic, sum(ln((coalesce(t.d, 0) + 1) / b.d)) AS coherence, count(*) AS n_pairs
    FROM single a JOIN single b ON a.model = b.model AND a.topic = b.topic AND b.rank < a.rank AND b.d > 0
    LEFT JOIN together t ON t.model = a.model AND t.topic = a.topic AND t.light = a.rank AND t.heavy = b.rank
    GROUP BY a.model, a.topic
)
SELECT model, topic, coalesce(coherence, 0) AS coherence, CAST(coalesce(n_pairs, 0) AS BIGINT) AS n_pairs,
       CAST((SELECT count(*) FROM single s WHERE s.model = t.model AND s.topic = t.topic AND s.d = 0) AS INTEGER) AS absent_terms
FROM topics t LEFT JOIN scores USING (model, topic)
