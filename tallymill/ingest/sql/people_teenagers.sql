-- People aged 13 to 19 in the text and JSON lines.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS doc
    FROM people_lines
    WHERE layout = 'json' AND json_type(doc) = 'OBJECT'
      -- DuckDB also accepts trailing commas and NaN, which JSON does not.
      AND NOT regexp_matches(regexp_replace(line, '"(\\.|[^"\\])*"', '0', 'g'), '(?i),\s*[]}]|nan|inf')
),
people AS (
    SELECT line_no, layout, split_part(line, ',', 1) AS name, try_cast(split_part(line, ',', 2) AS INT) AS age
    FROM people_lines
    WHERE layout = 'text' AND regexp_full_match(split_part(line, ',', 2), ' *\d{1,9} *')
    UNION ALL
    SELECT line_no, layout, doc ->> 'name', try_cast(doc ->> 'age' AS INT)
    FROM objects
    WHERE json_type(doc, 'age') IN ('BIGINT', 'UBIGINT')
)
SELECT line_no, layout, age, 'Name: ' || coalesce(name, 'null') AS caption
FROM people
WHERE age BETWEEN 13 AND 19
