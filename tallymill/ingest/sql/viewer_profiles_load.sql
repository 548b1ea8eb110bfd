-- The pipe-separated profiles, typed.
WITH split_lines AS (
    SELECT line_no, string_split(line, '|') AS field FROM people_lines WHERE layout = 'pipe'
)
SELECT line_no, try_cast(field[1] AS BIGINT) AS user_id,
       CASE WHEN regexp_full_match(field[2], '\d{1,9}') THEN field[2]::INT END AS age,
       nullif(field[3], '') AS gender, nullif(field[4], '') AS occupation, nullif(field[5], '') AS zip_code
FROM split_lines
WHERE len(field) = 5 AND regexp_full_match(field[1], '\d{1,9}')
