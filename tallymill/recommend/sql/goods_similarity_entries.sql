-- The well-formed entries of the dictionary.
WITH entries AS (
    SELECT goods_id, place, split_part(entry, ':', 1) AS other_id,
           try_cast(split_part(entry, ':', 2) AS DOUBLE) AS similarity
    FROM (
        SELECT goods_id, unnest(string_split(similar_goods, ',')) AS entry,
               generate_subscripts(string_split(similar_goods, ','), 1) AS place
        FROM goods_similarity
    )
    WHERE regexp_full_match(entry, '\d+:-?\d+(\.\d+)?([eE][-+]?\d+)?') AND isfinite(similarity)
)
SELECT goods_id, (row_number() OVER (PARTITION BY goods_id ORDER BY place) - 1)::INT AS entry_no, other_id, similarity
FROM entries
