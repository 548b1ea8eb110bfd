-- Tokens without common English words.
WITH tokenised AS (
    SELECT doc_id, regexp_extract_all(text, '[^\t-\r ]+') AS tokens FROM documents WHERE text IS NOT NULL
)
SELECT doc_id,
       [token FOR token IN tokens IF lower(token) NOT IN (
           'a', 'an', 'and', 'are', 'as', 'at', 'be', 'but', 'by', 'for', 'from', 'had', 'has', 'have', 'he', 'i',
           'in', 'is', 'it', 'not', 'of', 'on', 'or', 'she', 'that', 'the', 'this', 'to', 'was', 'were', 'with'
       )] AS kept,
       (len(tokens) - len(kept))::INT AS removed
FROM tokenised
