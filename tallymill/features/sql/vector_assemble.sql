-- Two number columns and the features as one vector.
WITH points AS (
    SELECT * FROM labeled_points WHERE len(features) = 10 AND len([x FOR x IN features IF isfinite(x)]) = 10
)
SELECT point_id, [hour_of_day, mobile] || features AS assembled
FROM points
WHERE isfinite(hour_of_day) AND mobile IS NOT NULL
