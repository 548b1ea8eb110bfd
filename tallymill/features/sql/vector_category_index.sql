-- Features with at most ten values replaced by category numbers.
WITH points AS (
    SELECT * FROM labeled_points WHERE len(features) = 10 AND len([x FOR x IN features IF isfinite(x)]) = 10
),
cells AS (
    SELECT point_id, unnest(range(10))::INT AS feature_no, unnest(features) AS x FROM points
),
numbers AS (
    SELECT feature_no, x, row_number() OVER (PARTITION BY feature_no ORDER BY x <> 0, x) - 1 AS number
    FROM (SELECT DISTINCT feature_no, x FROM cells)
    QUALIFY count(*) OVER (PARTITION BY feature_no) <= 10
)
SELECT point_id, list(coalesce(number, x) ORDER BY feature_no) AS indexed,
       coalesce(list(feature_no ORDER BY feature_no) FILTER (number IS NOT NULL), []) AS categorical
FROM cells LEFT JOIN numbers USING (feature_no, x)
GROUP BY point_id
