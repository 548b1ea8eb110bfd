-- Measures at every distinct score.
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
)
SELECT *,
       if(true_positives = 0, 0, 2 * precision_value * recall_value / (precision_value + recall_value)) AS f1,
       if(true_positives = 0, 0, 5 * precision_value * recall_value / (4 * precision_value + recall_value)) AS f2
FROM curve
