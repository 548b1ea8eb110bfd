-- Two picked features, and the first three weighted.
WITH points AS (
    SELECT * FROM labeled_points WHERE len(features) = 10 AND len([x FOR x IN features IF isfinite(x)]) = 10
)
SELECT point_id, features[2:3] AS sliced, [0, features[2], 2 * features[3]] AS weighted FROM points
