"""Helpers for preparing training data and evaluating predictions on a test split."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lit, when

from tallymill.functions.sampling import DEFAULT_SEED, is_sampled
from tallymill.plans.lineage import checkpoint_with_metrics

log = logging.getLogger(__name__)

# Name of the feature vector column passed to MLlib as featuresCol.
VECTOR_COLUMN = "vector"


class NoTrainingRows(ValueError):
    """Raised when the training set has no rows."""

    def __init__(self):
        super().__init__("there are no usable rows to train on")


def require_non_empty(rows: DataFrame) -> DataFrame:
    if rows.isEmpty():
        raise NoTrainingRows
    return rows


def fit(estimator: Estimator, rows: DataFrame) -> Model:
    """Fit an MLlib estimator, checking for empty input only if fitting fails."""
    try:
        return estimator.fit(rows)
    except (Py4JJavaError, PySparkException):
        require_non_empty(rows)
        raise


def with_vector(
    rows: DataFrame, num_features: int, features: Column | None = None
) -> DataFrame:
    """Add ``features`` as an MLlib vector, with size metadata so estimators need not infer it from the data."""
    vector = array_to_vector(col("features") if features is None else features)
    return rows.select(
        "*",
        vector.alias(VECTOR_COLUMN, metadata={"ml_attr": {"num_attrs": num_features}}),
    )


def with_holdout(
    rows: DataFrame, id_col: str, test_fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add an ``is_test`` flag that is true with probability ``test_fraction`` and deterministic for each ID."""
    return rows.withColumn("is_test", is_sampled(id_col, test_fraction, seed))


def get_train_split(rows: DataFrame) -> DataFrame:
    return rows.filter(~col("is_test"))


def get_test_split(rows: DataFrame) -> DataFrame:
    return rows.filter(col("is_test"))


def with_test_metric(
    predictions_df: DataFrame, metric_expr: Column, metric_name: str
) -> DataFrame:
    """Log the mean of ``metric_expr`` over the test split and add it to every row (null if the split is empty)."""
    checkpointed_df, metrics = checkpoint_with_metrics(
        predictions_df, mean=avg(when(col("is_test"), metric_expr.cast("double")))
    )
    log.info("%s: %s", metric_name, metrics["mean"])
    return checkpointed_df.withColumn(metric_name, lit(metrics["mean"]).cast("double"))


def positive_probability(probability_col: str = "probability") -> Column:
    """Extract the probability of class 1 from an MLlib classifier's probability vector."""
    return vector_to_array(col(probability_col))[1]
