-- Sightings per person, camera and day.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
    FROM topic_messages
    WHERE topic = 'capture' AND json_type(doc) = 'OBJECT'
      -- DuckDB also accepts trailing commas and NaN, which JSON does not.
      AND NOT regexp_matches(regexp_replace(payload, '"(\\.|[^"\\])*"', '0', 'g'), '(?i),\s*[]}]|nan|inf')
),
sighted AS (
    SELECT unnest(doc ->> '$.captureFaces[*].vids[*]') AS vid, coalesce(doc ->> 'cameraId', '') AS camera,
           coalesce(doc ->> 'captureTime', '0') AS seconds
    FROM objects
)
SELECT vid, camera, strftime(DATE '1970-01-01' + (try_cast(seconds AS BIGINT) // 86400)::INT, '%m%d') AS mmdd,
       count(*) AS sightings
FROM sighted
WHERE vid IS NOT NULL AND regexp_full_match(seconds, '\d{1,10}')
GROUP BY ALL
