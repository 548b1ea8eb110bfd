-- Trapezoid areas under the ROC and precision-recall curves.
WITH curve AS (
    SELECT score AS threshold,
           sum(sum(outcome)) OVER (ORDER BY score DESC)::BIGINT AS true_positives,
           sum(sum(1 - outcome)) OVER (ORDER BY score DESC)::BIGINT AS false_positives,
           true_positives / (true_positives + false_positives) AS precision_value,
           true_positives / greatest(sum(sum(outcome)) OVER (), 1) AS recall_value,
           false_positives / greatest(sum(sum(1 - outcome)) OVER (), 1) AS false_positive_rate
    FROM scored_cases
    WHERE outcome IN (0, 1) AND isfinite(score)
    GROUP BY score
),
strips AS (
    SELECT true_positives, false_positives,
           (false_positive_rate - lag(false_positive_rate, 1, 0) OVER falling)
               * (recall_value + lag(recall_value, 1, 0) OVER falling) / 2 AS roc,
           (recall_value - lag(recall_value, 1, 0) OVER falling)
               * (precision_value + lag(precision_value, 1, 1) OVER falling) / 2 AS pr
    FROM curve
    WINDOW falling AS (ORDER BY threshold DESC)
)
SELECT coalesce(max(true_positives), 0) AS positives, coalesce(max(false_positives), 0) AS negatives,
       CASE WHEN positives > 0 AND negatives > 0 THEN sum(roc) END AS roc_area,
       CASE WHEN positives > 0 AND negatives > 0 THEN sum(pr) END AS pr_area
FROM strips
