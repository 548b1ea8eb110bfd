-- Each goods' twenty most similar others, from all pairs.
WITH seen AS (
    SELECT DISTINCT account_id, split_part(mention, ':', 1) AS goods_id
    FROM (SELECT account_id, unnest(string_split(goods_ids, ',')) AS mention FROM user_traces)
    WHERE account_id IS NOT NULL AND regexp_full_match(goods_id, '\d+')
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY goods_id) AS accounts FROM seen
),
pairs AS (
    SELECT own.goods_id, other.goods_id AS other_id, count(*) AS shared_accounts,
           count(*) / sqrt(max(own.accounts) * max(other.accounts)) AS similarity
    FROM sized AS own JOIN sized AS other ON own.account_id = other.account_id AND own.goods_id <> other.goods_id
    GROUP BY ALL
)
SELECT goods_id, other_id,
       row_number() OVER (PARTITION BY goods_id ORDER BY round(similarity, 9) DESC, other_id)::INT AS place,
       shared_accounts, similarity
FROM pairs
QUALIFY place <= 20
