"""Survival regression for durations that may be right-censored."""

from collections.abc import Sequence

from pyspark.ml.regression import AFTSurvivalRegression, AFTSurvivalRegressionModel
from pyspark.sql import DataFrame

from tallymill.learning.data import VECTOR_COLUMN, fit


def fit_survival(
    df: DataFrame, duration_col: str, event_col: str, quantiles: Sequence[float]
) -> AFTSurvivalRegressionModel:
    """Fit a Weibull accelerated failure time (AFT) model that outputs ``prediction`` and ``quantiles``.

    ``event_col`` is 1 if the event was observed and 0 if the duration is right-censored.
    """
    estimator = AFTSurvivalRegression(
        featuresCol=VECTOR_COLUMN,
        labelCol=duration_col,
        censorCol=event_col,
        quantileProbabilities=list(quantiles),
        quantilesCol="quantiles",
    )
    return fit(estimator, df)
