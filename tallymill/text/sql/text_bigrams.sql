-- Each token joined to the next.
WITH tokenised AS (
    SELECT doc_id, regexp_extract_all(text, '[^\t-\r ]+') AS tokens FROM documents WHERE text IS NOT NULL
)
SELECT doc_id, [tokens[i] || ' ' || tokens[i + 1] FOR i IN range(1, len(tokens))] AS bigrams FROM tokenised
