-- The last action on each goods in every account's newest history.
WITH newest AS (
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
)
SELECT * FROM actions
