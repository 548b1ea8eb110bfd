-- Features divided by their sample standard deviation.
WITH points AS (
    SELECT * FROM labeled_points WHERE len(features) = 10 AND len([x FOR x IN features IF isfinite(x)]) = 10
),
cells AS (
    SELECT point_id, unnest(range(10))::INT AS feature_no, unnest(features) AS x FROM points
),
spreads AS (
    SELECT feature_no, min(x) = max(x) AS is_constant, stddev_samp(x) AS deviation FROM cells GROUP BY feature_no
)
SELECT point_id, feature_no, if(is_constant, 0, x / deviation) AS scaled FROM cells JOIN spreads USING (feature_no)
