-- The groups of documents that are equal but for white space, with the one that stays.
WITH squeezed AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
), grouped AS (
    SELECT doc_id, content,
           first_value(doc_id) OVER (PARTITION BY content ORDER BY chars DESC, doc_id NULLS LAST) AS keep_id,
           row_number() OVER (PARTITION BY content ORDER BY chars DESC, doc_id NULLS LAST) AS place,
           count(*) OVER (PARTITION BY content) AS group_size
    FROM squeezed
)
SELECT doc_id, keep_id, group_size, place = 1 AS kept, sha256(content) AS text_sha256
FROM grouped
