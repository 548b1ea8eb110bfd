-- Pearson's test of each feature against clicked.
WITH points AS (
    SELECT * FROM labeled_points WHERE len(features) = 10 AND len([x FOR x IN features IF isfinite(x)]) = 10
),
cells AS (
    SELECT point_id, clicked, unnest(range(10))::INT AS feature_no, unnest(features) AS x FROM points
),
observed AS (
    SELECT feature_no, x, clicked, count(*) AS seen,
           sum(seen) OVER (PARTITION BY feature_no, x) * sum(seen) OVER (PARTITION BY feature_no, clicked)
               / sum(seen) OVER (PARTITION BY feature_no) AS expected
    FROM cells
    WHERE clicked IN (0, 1)
    GROUP BY feature_no, x, clicked
),
tests AS (
    SELECT feature_no, sum(seen * seen / expected - seen) AS statistic,
           (count(DISTINCT x) - 1) * (count(DISTINCT clicked) - 1) AS freedom
    FROM observed
    GROUP BY feature_no
)
SELECT *, row_number() OVER (ORDER BY round(statistic, 7) DESC, feature_no) = 1 AS selected FROM tests
