-- Words per second.
WITH words AS (
    SELECT sent_at, unnest(string_split(rtrim(payload, ' '), ' ')) AS word
    FROM topic_messages
    WHERE topic = 'text' AND (payload = '' OR rtrim(payload, ' ') <> '')
)
SELECT date_trunc('second', sent_at) AS second_start, word, count(*) AS occurrences FROM words GROUP BY ALL
