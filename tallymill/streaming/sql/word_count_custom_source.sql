-- Occurrences of the pieces between single spaces in the lines of all documents.
WITH lines AS (
    SELECT unnest(regexp_split_to_array(text, '\r\n|\n|\r')) AS line FROM documents
),
words AS (
    SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS word
    FROM lines
    WHERE line = '' OR rtrim(line, ' ') <> ''
)
SELECT word, count(*) AS occurrences FROM words GROUP BY word
