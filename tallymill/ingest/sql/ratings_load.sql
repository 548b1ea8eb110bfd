-- The valid rating lines, typed.
WITH ratings AS (
    SELECT line_no, try_cast(field[1] AS BIGINT) AS user_id, try_cast(field[2] AS BIGINT) AS item_id,
           try_cast(field[3] AS DOUBLE) AS rating, field[4] AS time_field
    FROM (SELECT line_no, regexp_split_to_array(line, '\t|,|::') AS field FROM rating_lines)
    WHERE regexp_full_match(field[1], '\d{1,9}') AND regexp_full_match(field[2], '\d{1,9}')
      AND regexp_full_match(field[3], '-?\d+(\.\d+)?([eE][-+]?\d+)?') AND isfinite(rating)
)
SELECT line_no, user_id, item_id, rating,
       CASE WHEN regexp_full_match(time_field, '\d{1,10}') THEN time_field::BIGINT END AS rated_seconds
FROM ratings
