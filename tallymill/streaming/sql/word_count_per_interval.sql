-- Words per two seconds.
WITH words AS (
    SELECT sent_at, unnest(string_split(rtrim(payload, ' '), ' ')) AS word
    FROM topic_messages
    WHERE topic = 'text' AND (payload = '' OR rtrim(payload, ' ') <> '')
)
SELECT time_bucket(INTERVAL 2 SECOND, sent_at, TIMESTAMP '1970-01-01') AS interval_start, word, count(*) AS occurrences
FROM words
GROUP BY ALL
