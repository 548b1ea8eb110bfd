-- Name and city of every JSON line.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS doc
    FROM people_lines
    WHERE layout = 'json' AND json_type(doc) = 'OBJECT'
      -- DuckDB also accepts trailing commas and NaN, which JSON does not.
      AND NOT regexp_matches(regexp_replace(line, '"(\\.|[^"\\])*"', '0', 'g'), '(?i),\s*[]}]|nan|inf')
)
SELECT line_no, doc ->> 'name' AS person_name, doc ->> '$.address.city' AS city,
       'Name: ' || coalesce(person_name, 'null') || ', City: ' || coalesce(city, 'null') AS caption
FROM objects
