-- Sum and product of the first two features.
WITH points AS (
    SELECT * FROM labeled_points WHERE len(features) = 10 AND len([x FOR x IN features IF isfinite(x)]) = 10
)
SELECT point_id, features[1] AS v1, features[2] AS v2, v1 + v2 AS v3, v1 * v2 AS v4 FROM points
