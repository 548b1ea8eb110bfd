-- Read positions after every message has been delivered once.
SELECT topic, partition_no, min(log_offset) AS first_offset, max(log_offset) + 1 AS next_offset,
       count(*) AS messages, coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM topic_messages
GROUP BY ALL
