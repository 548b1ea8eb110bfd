-- Every face message that is a JSON object.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
    FROM topic_messages
    WHERE topic = 'face' AND json_type(doc) = 'OBJECT'
      -- DuckDB also accepts trailing commas and NaN, which JSON does not.
      AND NOT regexp_matches(regexp_replace(payload, '"(\\.|[^"\\])*"', '0', 'g'), '(?i),\s*[]}]|nan|inf')
)
SELECT sent_at, partition_no, log_offset, doc ->> 'name' AS name,
       if(regexp_full_match(doc ->> 'age', '\d{1,9}'), try_cast(doc ->> 'age' AS INT), 0) AS age
FROM objects
