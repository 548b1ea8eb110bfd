-- Messages per two seconds.
SELECT time_bucket(INTERVAL 2 SECOND, sent_at, TIMESTAMP '1970-01-01') AS interval_start, count(*) AS messages
FROM topic_messages
GROUP BY ALL
