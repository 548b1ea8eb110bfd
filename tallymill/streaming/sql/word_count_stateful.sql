-- Word totals, in which 'hello' and 'world' start at 1.
WITH words AS (
    SELECT unnest(string_split(rtrim(payload, ' '), ' ')) AS word
    FROM topic_messages
    WHERE topic = 'text' AND (payload = '' OR rtrim(payload, ' ') <> '')
)
SELECT word, count(*) AS total
FROM (SELECT word FROM words UNION ALL SELECT unnest(['hello', 'world']))
GROUP BY word
