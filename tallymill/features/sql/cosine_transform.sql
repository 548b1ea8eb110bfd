-- The orthonormal discrete cosine transform.
WITH points AS (
    SELECT * FROM labeled_points WHERE len(features) = 10 AND len([x FOR x IN features IF isfinite(x)]) = 10
),
cells AS (
    SELECT point_id, unnest(range(10))::INT AS feature_no, unnest(features) AS x FROM points
),
spectrum AS (
    SELECT point_id, k, sqrt(if(k = 0, 0.1, 0.2)) * sum(x * cos(pi() * (2 * feature_no + 1) * k / 20)) AS size
    FROM (SELECT *, unnest(range(10)) AS k FROM cells)
    GROUP BY point_id, k
)
SELECT point_id, k::INT AS frequency_no, if(abs(size) < 1e-9, 0, size) AS coefficient FROM spectrum
