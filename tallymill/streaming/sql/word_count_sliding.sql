-- Lower-cased words per six seconds, every two seconds.
WITH words AS (
    SELECT sent_at, unnest(string_split(rtrim(payload, ' '), ' ')) AS word
    FROM topic_messages
    WHERE topic = 'text' AND (payload = '' OR rtrim(payload, ' ') <> '')
)
SELECT time_bucket(INTERVAL 2 SECOND, sent_at, TIMESTAMP '1970-01-01') - to_seconds(earlier) AS window_start,
       lower(word) AS word, count(*) AS occurrences
FROM (SELECT *, unnest([0, 2, 4]) AS earlier FROM words)
GROUP BY ALL
