-- One row per well-formed click.
WITH pieces AS (
    SELECT partition_no, log_offset, sent_at, unnest(string_split(payload, ' ')) AS piece,
           (generate_subscripts(string_split(payload, ' '), 1) - 1)::INT AS piece_no
    FROM topic_messages
    WHERE topic = 'user_trace'
),
objects AS (
    SELECT *, CASE WHEN json_valid(piece) THEN piece::JSON END AS doc
    FROM pieces
    WHERE json_type(doc) = 'OBJECT'
      -- DuckDB also accepts trailing commas and NaN, which JSON does not.
      AND NOT regexp_matches(regexp_replace(piece, '"(\\.|[^"\\])*"', '0', 'g'), '(?i),\s*[]}]|nan|inf')
),
clicks AS (
    SELECT partition_no, log_offset, piece_no, sent_at,
           try_cast(split_part(click, ':', 1) AS BIGINT) AS account_id, split_part(click, ':', 2) AS goods_id
    FROM (SELECT *, doc ->> 'Data' AS data, split_part(try(url_decode(data)), '=', 2) AS click FROM objects)
    WHERE json_type(doc, 'Data') = 'VARCHAR' AND regexp_full_match(data, '([^%]|%[0-9A-Fa-f]{2})*')
      AND regexp_full_match(click, '\d{1,18}:\d{1,18}')
)
SELECT * FROM clicks
