-- Sparse lines as vectors of forty features.
WITH well_formed AS (
    SELECT line_no, string_split(line, ' ') AS field
    FROM point_lines
    WHERE layout = 'sparse'
      AND regexp_full_match(line, '-?\d+(\.\d+)?([eE][-+]?\d+)?( \d+:-?\d+(\.\d+)?([eE][-+]?\d+)?)*')
),
typed AS (
    SELECT line_no, try_cast(field[1] AS DOUBLE) AS label,
           [try_cast(split_part(entry, ':', 1) AS DOUBLE) FOR entry IN field[2:]] AS indices,
           [try_cast(split_part(entry, ':', 2) AS DOUBLE) FOR entry IN field[2:]] AS amounts
    FROM well_formed
)
SELECT line_no, label,
       [coalesce(amounts[list_position(indices, i)], 0) FOR i IN range(1, 41)] AS features,
       len([amount FOR amount IN amounts IF amount <> 0])::INT AS non_zero
FROM typed
WHERE indices = list_sort(list_distinct([i FOR i IN indices IF i BETWEEN 1 AND 40]))
  AND list_bool_and([isfinite(number) FOR number IN list_append(amounts, label)])
