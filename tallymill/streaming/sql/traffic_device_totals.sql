-- Streamed passes with a readable plate, per device.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
    FROM topic_messages
    WHERE topic = 'traffic' AND json_type(doc) = 'OBJECT'
      -- DuckDB also accepts trailing commas and NaN, which JSON does not.
      AND NOT regexp_matches(regexp_replace(payload, '"(\\.|[^"\\])*"', '0', 'g'), '(?i),\s*[]}]|nan|inf')
)
SELECT coalesce(doc ->> 'PUID', '') AS device, count(*) AS passes
FROM objects
WHERE (doc ->> 'HPHM') NOT IN ('', '-', '?', '无牌', '00000000', 'XXXXXXX', '11111111', '0', '车牌', '未知', '未识别', '无车牌')
GROUP BY device
