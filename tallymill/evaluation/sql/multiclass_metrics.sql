-- Measures per true class, and their weighted means.
WITH pairs AS (
    SELECT true_class, predicted_class FROM scored_cases WHERE true_class IS NOT NULL AND predicted_class IS NOT NULL
),
counts AS (
    SELECT true_class, count(*) AS cases, count(*) FILTER (true_class = predicted_class) AS hits,
           (SELECT count(*) FROM pairs AS other WHERE other.predicted_class = pairs.true_class) AS called
    FROM pairs
    GROUP BY true_class
),
classes AS (
    SELECT true_class::VARCHAR AS class_name, cases,
           hits / greatest(called, 1) AS precision_value, hits / cases AS recall_value,
           if(hits = 0, 0, 2 * precision_value * recall_value / (precision_value + recall_value)) AS f1,
           (called - hits) / greatest(sum(cases) OVER () - cases, 1) AS false_positive_rate
    FROM counts
)
SELECT * FROM classes
UNION ALL
SELECT 'weighted', sum(cases)::BIGINT, weighted_avg(precision_value, cases), weighted_avg(recall_value, cases),
       weighted_avg(f1, cases), weighted_avg(false_positive_rate, cases)
FROM classes
HAVING count(*) > 0
