-- Tag sets judged per case, pooled and per tag. t, p and h count true, predicted and shared tags.
WITH sets AS (
    SELECT list_distinct(true_tags) AS actual, list_distinct(predicted_tags) AS called,
           len(actual) AS t, len(called) AS p, len(list_intersect(actual, called)) AS h
    FROM scored_cases
    WHERE true_tags IS NOT NULL AND predicted_tags IS NOT NULL
),
tags AS (
    SELECT tag::VARCHAR AS level_name, count(*) FILTER (list_contains(actual, tag)) AS t,
           count(*) FILTER (list_contains(called, tag)) AS p,
           count(*) FILTER (list_contains(actual, tag) AND list_contains(called, tag)) AS h
    FROM (SELECT actual, called, unnest(list_distinct(actual || called)) AS tag FROM sets)
    GROUP BY tag
    HAVING t > 0
)
SELECT 'cases' AS level_name, avg(h / greatest(p, 1)) AS precision_value, avg(h / greatest(t, 1)) AS recall_value,
       avg(2 * h / greatest(p + t, 1)) AS f1, avg(h / greatest(p + t - h, 1)) AS accuracy,
       coalesce(avg(p + t - 2 * h) / nullif((SELECT count(*) FROM tags), 0), 0) AS hamming_loss,
       avg((p = h AND t = h)::INT) AS subset_accuracy
FROM sets
HAVING count(*) > 0
UNION ALL
SELECT level_name, h / greatest(p, 1), h / greatest(t, 1), 2 * h / greatest(p + t, 1), NULL, NULL, NULL
FROM (SELECT * FROM tags UNION ALL SELECT 'micro', sum(t), sum(p), sum(h) FROM sets HAVING count(*) > 0)
