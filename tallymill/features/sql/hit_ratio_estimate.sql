-- Four times the share of points inside the unit circle.
WITH points AS (
    SELECT * FROM labeled_points WHERE len(features) = 10 AND len([x FOR x IN features IF isfinite(x)]) = 10
)
SELECT count(*) AS points, count(*) FILTER (x * x + y * y < 1) AS hits, 4 * hits / nullif(count(*), 0) AS area
FROM (SELECT features[6] AS x, features[7] AS y FROM points)
