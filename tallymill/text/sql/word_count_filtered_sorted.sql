-- Word counts without blanks and plain numbers, in descending order.
WITH words AS (
    SELECT unnest(regexp_split_to_array(text, '[ \n\r]')) AS word FROM documents
)
SELECT word, count(*) AS occurrences, row_number() OVER (ORDER BY word DESC) AS place
FROM words
WHERE NOT regexp_full_match(word, '[\x00-\x20]*|\d+')
GROUP BY word
