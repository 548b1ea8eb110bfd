-- The first face older than 20 in every ten seconds.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
    FROM topic_messages
    WHERE topic = 'face' AND json_type(doc) = 'OBJECT'
      -- DuckDB also accepts trailing commas and NaN, which JSON does not.
      AND NOT regexp_matches(regexp_replace(payload, '"(\\.|[^"\\])*"', '0', 'g'), '(?i),\s*[]}]|nan|inf')
)
SELECT time_bucket(INTERVAL 10 SECOND, sent_at, TIMESTAMP '1970-01-01') AS window_start,
       doc ->> 'name' AS person_name, try_cast(doc ->> 'age' AS INT) AS age
FROM objects
WHERE regexp_full_match(doc ->> 'age', '\d{1,9}') AND age > 20
QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY sent_at, partition_no, log_offset) = 1
