-- Hits and bytes per address, user and request; the rest share a group of nulls.
WITH parsed AS (
    SELECT line_no, unnest(regexp_extract(
        line,
        '^([\d.]+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(.+?)" (\d{3}) ([\d\-]+) "([^"]+)" "([^"]+)"',
        ['ip', 'identity', 'user_name', 'time', 'request', 'status', 'bytes']
    ))
    FROM access_lines
)
SELECT CASE WHEN user_name NOT IN ('', '-') THEN ip END AS ip,
       CASE WHEN user_name NOT IN ('', '-') THEN user_name END AS user_name,
       CASE WHEN user_name NOT IN ('', '-') THEN request END AS request,
       count(*) AS hits,
       sum(coalesce(try_cast(bytes AS BIGINT), 0))::BIGINT AS total_bytes
FROM parsed
GROUP BY ALL
