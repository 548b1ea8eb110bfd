-- Counts against the three most frequent terms and against a given vocabulary.
WITH tokenised AS (
    SELECT doc_id, regexp_extract_all(text, '[^\t-\r ]+') AS tokens FROM documents WHERE text IS NOT NULL
),
term_counts AS (
    SELECT doc_id, term, count(*) AS term_count FROM (SELECT doc_id, unnest(tokens) AS term FROM tokenised) GROUP BY ALL
),
best AS (
    SELECT term, sum(term_count) AS occurrences
    FROM term_counts GROUP BY term HAVING count(*) >= 2 ORDER BY occurrences DESC, term LIMIT 3
),
with_vocabulary AS (
    SELECT *, (SELECT coalesce(list(term ORDER BY occurrences DESC, term), []) FROM best) AS vocabulary FROM tokenised
)
SELECT doc_id, vocabulary,
       [len([token FOR token IN tokens IF token = term]) FOR term IN vocabulary] AS counts,
       [len([token FOR token IN tokens IF token = term]) FOR term IN ['a', 'b', 'c']] AS given_counts
FROM with_vocabulary
