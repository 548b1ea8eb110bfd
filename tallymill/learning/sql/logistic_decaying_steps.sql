-- Weights after twenty shrinking steps against the mean gradient.
WITH RECURSIVE parsed AS (
    SELECT line_no, [try_cast(field AS DOUBLE) FOR field IN regexp_split_to_array(line, '[ ,]')] AS numbers
    FROM point_lines
    WHERE layout = 'comma' AND regexp_replace(line, '-?\d+(\.\d+)?([eE][-+]?\d+)?', '0', 'g') = '0,0 0'
),
points AS (
    SELECT line_no, (numbers[1] = 1)::INT AS y, numbers[2:] AS x
    FROM parsed
    WHERE numbers[1] IN (0, 1) AND list_bool_and([isfinite(number) FOR number IN numbers])
),
descent(iteration, weights) AS (
    SELECT 0, [0::DOUBLE FOR i IN range(2)]
    UNION ALL
    SELECT iteration + 1, list(weight ORDER BY i)
    FROM (
        SELECT iteration, i,
               weights[i] - coalesce(avg(error * x[i]) / sqrt(iteration + 1), 0) AS weight
        FROM (
            SELECT *, 1 / (1 + exp(-list_dot_product(x, weights))) - y AS error, unnest(range(1, 3)) AS i
            FROM descent LEFT JOIN points ON true
            WHERE iteration < 20
        )
        GROUP BY iteration, weights, i
    )
    GROUP BY iteration
)
SELECT unnest(range(2))::INT AS feature_no, unnest(weights) AS weight FROM descent WHERE iteration = 20
