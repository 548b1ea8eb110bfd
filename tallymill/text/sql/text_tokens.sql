-- Lower-case tokens, split at white space and at non-word characters.
WITH lowered AS (
    SELECT doc_id, text, regexp_replace(lower(text), '[\t-\r ]+$', '') AS trimmed FROM documents WHERE text IS NOT NULL
)
SELECT doc_id,
       CASE WHEN trimmed = '' AND text <> '' THEN [] ELSE regexp_split_to_array(trimmed, '[\t-\r ]') END
           AS space_tokens,
       regexp_extract_all(trimmed, '\w+') AS word_tokens
FROM lowered
