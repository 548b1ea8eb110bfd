"""Regression metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, var_pop, when

from tallymill.functions.numbers import is_finite


def compute_regression_metrics(
    predictions: DataFrame, true_column: str, predicted_column: str
) -> DataFrame:
    """Return one row with MSE, RMSE, MAE, R-squared and explained variance over rows where both values are finite.

    R-squared is null if the true values are constant, and every metric is null if there are no valid rows.
    """
    actual = col(true_column)
    predicted = col(predicted_column)
    error = actual - predicted
    mse = avg(error * error)
    return predictions.filter(is_finite(actual) & is_finite(predicted)).agg(
        count("*").alias("cases"),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        when(F.min(actual) < F.max(actual), 1 - try_divide(mse, var_pop(actual))).alias(
            "r2"
        ),
        # Mean squared deviation of the predictions from the true mean, decomposed to avoid a second pass.
        (var_pop(predicted) + avg(error) * avg(error)).alias("explained_variance"),
    )
