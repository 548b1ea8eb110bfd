-- Products of two features up to degree three.
WITH points AS (
    SELECT * FROM labeled_points WHERE len(features) = 10 AND len([x FOR x IN features IF isfinite(x)]) = 10
)
SELECT point_id, unnest(range(9))::INT AS term_no,
       unnest([x, x * x, x * x * x, y, x * y, x * x * y, y * y, x * y * y, y * y * y]) AS term_value
FROM (SELECT point_id, features[1] AS x, features[2] AS y FROM points)
