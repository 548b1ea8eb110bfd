-- The fields of every log line.
WITH parsed AS (
    SELECT line_no, unnest(regexp_extract(
        line,
        '^([\d.]+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(.+?)" (\d{3}) ([\d\-]+) "([^"]+)" "([^"]+)"',
        ['ip', 'identity', 'user_name', 'time', 'request', 'status', 'bytes']
    ))
    FROM access_lines
)
SELECT line_no, nullif(ip, '') AS ip, nullif(user_name, '') AS user_name, nullif(request, '') AS request,
       try_cast(status AS INT) AS status, try_cast(bytes AS BIGINT) AS bytes_sent
FROM parsed
