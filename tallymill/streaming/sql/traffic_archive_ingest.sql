-- The first delivery of every vehicle record, and how many there were.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc, ['VARCHAR', 'BIGINT', 'UBIGINT'] AS textual
    FROM topic_messages
    WHERE topic = 'traffic' AND json_type(doc) = 'OBJECT'
      -- DuckDB also accepts trailing commas and NaN, which JSON does not.
      AND NOT regexp_matches(regexp_replace(payload, '"(\\.|[^"\\])*"', '0', 'g'), '(?i),\s*[]}]|nan|inf')
),
records AS (
    SELECT CASE WHEN list_contains(textual, json_type(doc, 'CLXXBH')) THEN doc ->> 'CLXXBH' END AS clxxbh,
           CASE WHEN list_contains(textual, json_type(doc, 'HPHM')) THEN doc ->> 'HPHM' END AS hphm,
           CASE WHEN list_contains(textual, json_type(doc, 'PUID')) THEN doc ->> 'PUID' END AS puid,
           sent_at, partition_no, log_offset
    FROM objects
)
SELECT clxxbh, hphm, puid, sent_at AS passed_at, count(*) OVER (PARTITION BY clxxbh) AS deliveries
FROM records
WHERE clxxbh <> ''
QUALIFY row_number() OVER (PARTITION BY clxxbh ORDER BY sent_at, partition_no, log_offset) = 1
