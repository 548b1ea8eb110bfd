-- TF-IDF per document and lower-cased term.
WITH tokenised AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[^\t-\r ]+') AS tokens FROM documents WHERE text IS NOT NULL
),
term_counts AS (
    SELECT doc_id, term, count(*) AS term_count FROM (SELECT doc_id, unnest(tokens) AS term FROM tokenised) GROUP BY ALL
)
SELECT doc_id, term, term_count, count(*) OVER (PARTITION BY term) AS doc_count,
       term_count * ln(((SELECT count(*) FROM tokenised) + 1) / (doc_count + 1)) AS weight
FROM term_counts
