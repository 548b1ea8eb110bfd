-- The first feature as a flag and as a bucket.
WITH points AS (
    SELECT * FROM labeled_points WHERE len(features) = 10 AND len([x FOR x IN features IF isfinite(x)]) = 10
)
SELECT point_id, features[1] AS feature_value, (feature_value > 0.5)::INT AS flag,
       CASE WHEN feature_value < -0.5 THEN 0 WHEN feature_value < 0 THEN 1 WHEN feature_value < 0.5 THEN 2 ELSE 3 END
           AS bucket_no
FROM points
