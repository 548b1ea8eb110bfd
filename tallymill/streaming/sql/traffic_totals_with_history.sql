-- Archived and streamed passes with a readable plate, per device.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
    FROM topic_messages
    WHERE topic = 'traffic' AND json_type(doc) = 'OBJECT'
      -- DuckDB also accepts trailing commas and NaN, which JSON does not.
      AND NOT regexp_matches(regexp_replace(payload, '"(\\.|[^"\\])*"', '0', 'g'), '(?i),\s*[]}]|nan|inf')
),
passes AS (
    SELECT puid, hphm, true AS is_archived FROM vehicle_passes
    UNION ALL
    SELECT doc ->> 'PUID', encode(doc ->> 'HPHM'), false FROM objects
),
placeholders AS (
    SELECT encode(unnest(['', '-', '?', '无牌', '00000000', 'XXXXXXX', '11111111', '0', '车牌', '未知', '未识别', '无车牌']))
)
SELECT coalesce(puid, '') AS device, count(*) FILTER (is_archived) AS archived,
       count(*) FILTER (NOT is_archived) AS streamed, count(*) AS total
FROM passes
WHERE hphm NOT IN (SELECT * FROM placeholders)
GROUP BY device
