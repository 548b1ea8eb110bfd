-- Dense lines as vectors with a bias term, numbered per layout.
WITH shaped AS (
    SELECT line_no, layout, regexp_replace(line, '-?\d+(\.\d+)?([eE][-+]?\d+)?', '0', 'g') AS shape,
           [try_cast(field AS DOUBLE) FOR field IN regexp_split_to_array(line, '[ ,]')] AS numbers
    FROM point_lines
),
layouts(layout, shape, labelled) AS (
    VALUES ('space', '0' || repeat(' 0', 10), true), ('comma', '0,0 0', true), ('pair', '0,0', true),
           ('bare', '0 0 0', false), ('counts', '0' || repeat(' 0', 29), false)
)
SELECT line_no, layout, row_number() OVER (PARTITION BY layout ORDER BY line_no) - 1 AS row_no,
       CASE WHEN labelled THEN numbers[1] END AS label,
       list_append(CASE WHEN labelled THEN numbers[2:] ELSE numbers END, 1) AS features
FROM shaped JOIN layouts USING (layout, shape)
WHERE list_bool_and([isfinite(number) FOR number IN numbers])
