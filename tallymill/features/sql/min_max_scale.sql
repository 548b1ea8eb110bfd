-- Features mapped onto 0 to 1.
WITH points AS (
    SELECT * FROM labeled_points WHERE len(features) = 10 AND len([x FOR x IN features IF isfinite(x)]) = 10
),
cells AS (
    SELECT point_id, unnest(range(10))::INT AS feature_no, unnest(features) AS x FROM points
),
ranges AS (
    SELECT feature_no, min(x) AS low, max(x) AS high FROM cells GROUP BY feature_no
)
SELECT point_id, feature_no, if(low = high, 0.5, (x - low) / (high - low)) AS scaled
FROM cells JOIN ranges USING (feature_no)
