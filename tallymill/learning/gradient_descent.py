"""Logistic regression by full-batch gradient descent, also packaged as an MLlib estimator."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, when

from tallymill.functions.vectors import dot, sigmoid
from tallymill.plans.bounded import create_local_dataframe
from tallymill.plans.lineage import cached

log = logging.getLogger(__name__)

# Returns the multiplier for the summed gradient, given the 1-based iteration and the number of points.
StepRule = Callable[[int, int], float]


def summed_steps(iteration: int, points: int) -> float:
    """Return the multiplier for an unscaled step on the summed gradient."""
    return 1.0


def mean_steps(iteration: int, points: int) -> float:
    """Return the multiplier that converts the summed gradient to the mean gradient."""
    return 1.0 / points


def make_decaying_step_rule(step_size: float) -> StepRule:
    """Return a step rule that scales the mean gradient by ``step_size / sqrt(iteration)``."""
    return lambda iteration, points: step_size / math.sqrt(iteration) / points


def run_gradient_descent(
    points: DataFrame,
    initial_weights: Sequence[float],
    num_iterations: int,
    step_rule: StepRule,
) -> list[float]:
    """Run ``num_iterations`` gradient descent steps on the log loss and return the weights for ``features``.

    Rows with ``label`` > 0 are positive and all others negative, so both 0/1 and -1/1 labels work. There is no
    intercept or regularisation. Each step is one aggregation over cached columns that returns only the gradient
    and row count.
    """
    weights = [float(weight) for weight in initial_weights]
    log.info("initial weights: %s", weights)
    label_sign = when(col("label") > 0, 1.0).otherwise(-1.0)
    feature_cols = [f"x{i}" for i in range(len(weights))]
    signed_df = points.select(
        *[
            (col("features")[i] * label_sign).alias(name)
            for i, name in enumerate(feature_cols)
        ]
    )
    agg_exprs = [
        F.count("*"),
        *[F.sum(col("error") * col(name)) for name in feature_cols],
    ]
    with cached(signed_df):
        for iteration in range(1, num_iterations + 1):
            error = sigmoid(-dot(array(*feature_cols), weights))
            count, *neg_gradient = (
                signed_df.withColumn("error", error).agg(*agg_exprs).collect()[0]
            )
            if not count:
                break
            weights = [
                weight + step_rule(iteration, count) * delta
                for weight, delta in zip(weights, neg_gradient)
            ]
    log.info("final weights: %s", weights)
    return weights


def weights_to_dataframe(spark: SparkSession, weights: Sequence[float]) -> DataFrame:
    return create_local_dataframe(
        spark, enumerate(weights), "feature_no int, weight double"
    )


class _MarginParams(
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    maxIter = Param(
        Params._dummy(),
        "maxIter",
        "number of gradient steps; with 0 every prediction is 0",
        TypeConverters.toInt,
    )
    marginCol = Param(
        Params._dummy(),
        "marginCol",
        "output column for the margin",
        TypeConverters.toString,
    )

    def __init__(self, **kwargs):
        super().__init__()
        self._setDefault(maxIter=100, marginCol="margin")
        self._set(**kwargs)


class MarginClassifier(_MarginParams, Estimator):
    """A linear classifier on an ``array<double>`` column, compatible with MLlib pipelines and tuning.

    Weights are initialised to 0 and updated with the mean gradient for ``maxIter`` iterations (100 by default).
    """

    def _fit(self, dataset: DataFrame) -> MarginClassifierModel:
        points_df = dataset.select(self.getLabelCol(), self.getFeaturesCol()).toDF(
            "label", "features"
        )
        first_row = points_df.first()
        initial_weights = [0.0] * len(first_row.features) if first_row else []
        weights = (
            run_gradient_descent(
                points_df, initial_weights, self.getOrDefault(self.maxIter), mean_steps
            )
            if first_row
            else []
        )
        return self._copyValues(MarginClassifierModel(weights=weights))


class MarginClassifierModel(_MarginParams, Model):
    """Adds the margin (dot product of weights and features) and the prediction (1 if the margin is positive)."""

    weights = Param(
        Params._dummy(),
        "weights",
        "the learned weight of each feature",
        TypeConverters.toListFloat,
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        margin_col = self.getOrDefault(self.marginCol)
        scored_df = dataset.withColumn(
            margin_col, dot(col(self.getFeaturesCol()), self.getOrDefault(self.weights))
        )
        return scored_df.withColumn(
            self.getPredictionCol(), (col(margin_col) > 0).cast("double")
        )
