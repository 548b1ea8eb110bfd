-- Errors of numeric predictions.
WITH finite AS (
    SELECT true_value, predicted_value, true_value - predicted_value AS error, avg(true_value) OVER () AS true_mean
    FROM scored_cases
    WHERE isfinite(true_value) AND isfinite(predicted_value)
)
SELECT count(*) AS cases, avg(error * error) AS mse, sqrt(mse) AS rmse, avg(abs(error)) AS mae,
       CASE WHEN min(true_value) < max(true_value) THEN 1 - mse / var_pop(true_value) END AS r2,
       avg(pow(predicted_value - true_mean, 2)) AS explained_variance
FROM finite
