-- Each account's score for the candidates of its clicks.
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
),
newest AS (
    SELECT account_id, trace_id, string_split(goods_ids, ',') AS mentions
    FROM user_traces
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY mtime DESC NULLS LAST, trace_id DESC) = 1
),
actions AS (
    SELECT account_id, split_part(mention, ':', 1) AS goods_id,
           arg_max(coalesce(nullif(split_part(mention, ':', 2), ''), 'click'), place) AS last_action, trace_id
    FROM (SELECT *, unnest(mentions) AS mention, generate_subscripts(mentions, 1) AS place FROM newest)
    WHERE regexp_full_match(goods_id, '\d+')
    GROUP BY ALL
),
entries AS (
    SELECT goods_id, place, split_part(entry, ':', 1) AS other_id,
           try_cast(split_part(entry, ':', 2) AS DOUBLE) AS similarity
    FROM (
        SELECT goods_id, unnest(string_split(similar_goods, ',')) AS entry,
               generate_subscripts(string_split(similar_goods, ','), 1) AS place
        FROM goods_similarity
    )
    WHERE regexp_full_match(entry, '\d+:-?\d+(\.\d+)?([eE][-+]?\d+)?') AND isfinite(similarity)
),
candidates AS (
    SELECT DISTINCT account_id, goods_id AS clicked_goods, other_id AS candidate
    FROM clicks JOIN entries USING (goods_id)
),
scores AS (
    SELECT candidates.account_id, clicked_goods, candidate,
           sum(similarity * CASE WHEN last_action IS NULL THEN 0.1 WHEN last_action = 'click' THEN 0.2
                                 WHEN last_action = 'add_cart' THEN 0.6 WHEN last_action = 'order' THEN 0.8
                                 ELSE 0 END) / sum(similarity) AS score
    FROM candidates
    JOIN entries ON entries.goods_id = candidate
    LEFT JOIN actions ON actions.account_id = candidates.account_id AND actions.goods_id = other_id
    GROUP BY ALL
    HAVING sum(similarity) > 0
)
SELECT account_id, candidate AS goods_id, max(score) AS score FROM scores GROUP BY ALL
