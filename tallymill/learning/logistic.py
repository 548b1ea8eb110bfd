"""Logistic regression using MLlib's quasi-Newton optimisers, on DataFrames that contain ``VECTOR_COLUMN``."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.param import Params
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    explode,
    lit,
    when,
)

from tallymill.evaluation.binary import ThresholdCounts, compute_threshold_counts
from tallymill.functions.vectors import dot, append_bias
from tallymill.learning.data import VECTOR_COLUMN, fit, with_vector
from tallymill.plans.lineage import cached
from tallymill.plans.parallelism import run_concurrently
from tallymill.sources.models import JsonModel


def build_logistic_estimator(label_col: str, **params: Any) -> LogisticRegression:
    """Build an MLlib estimator for ``label_col``, forwarding ``params`` such as regParam and elasticNetParam."""
    return LogisticRegression(featuresCol=VECTOR_COLUMN, labelCol=label_col, **params)


def fit_logistic(
    rows: DataFrame, label_col: str, **params: Any
) -> LogisticRegressionModel:
    return fit(build_logistic_estimator(label_col, **params), rows)


def fit_multinomial(
    rows: DataFrame, label_col: str, classes: int, **params: Any
) -> LogisticRegressionModel:
    """Fit a multinomial model for classes 0 to ``classes - 1``, even if some are absent from the data."""
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": classes}}
    train_df = rows.withColumn(label_col, col(label_col).cast("double")).withMetadata(
        label_col, label_metadata
    )
    return fit_logistic(train_df, label_col, family="multinomial", **params)


def fit_with_overrides(
    estimator: Estimator, rows: DataFrame, *overrides: Mapping[str, Any]
) -> Model:
    """Fit a copy of ``estimator`` with the given parameter overrides. Later overrides take precedence."""
    param_map = {
        estimator.getParam(name): value
        for override in overrides
        for name, value in override.items()
    }
    return fit(estimator.copy(param_map), rows)


def get_stage_params(stage: Params) -> dict[str, Any]:
    """Return the parameters of an estimator, or those a model was fitted with, keyed by name."""
    return {param.name: value for param, value in stage.extractParamMap().items()}


def fit_with_penalised_bias(
    rows: DataFrame, label_col: str, num_features: int, penalty: float
) -> LogisticRegressionModel:
    """Fit L2-regularised weights for the unscaled ``features`` and a bias term that is penalised like any feature.

    MLlib gives constant columns zero weight. A row and its mirrored copy (features negated, label flipped) have the
    same loss, so training on both preserves the objective and leaves only all-zero columns constant.
    """
    features = append_bias(col("features"))
    sign = col("sign")
    mirrored = rows.select(
        "features", label_col, explode(array(lit(1.0), lit(-1.0))).alias("sign")
    ).select(
        when(sign > 0, col(label_col)).otherwise(1 - col(label_col)).alias(label_col),
        F.transform(features, lambda value: value * sign).alias("features"),
    )
    vectors = with_vector(mirrored, num_features + 1)
    return fit_logistic(
        vectors, label_col, regParam=penalty, fitIntercept=False, standardization=False
    )


def compute_probability_threshold_counts(
    predictions: DataFrame, label_col: str
) -> ThresholdCounts:
    """Compute per-threshold counts for the ``probability`` column against a 0/1 label."""
    return compute_threshold_counts(
        predictions.select(
            col(label_col).alias("outcome"), col("probability").alias("score")
        )
    )


def set_inclusive_threshold(model: LogisticRegressionModel, threshold: float) -> None:
    """Make the model predict 1 for probabilities at or above ``threshold``; MLlib's own threshold is exclusive."""
    model.setThreshold(math.nextafter(threshold, 0.0))


@dataclass(frozen=True)
class OneVersusRest(JsonModel):
    """A classifier with one binary model per class. Unlike PySpark's OneVsRest, it predicts without a Python UDF."""

    weights: list[list[float]]
    intercepts: list[float]

    @classmethod
    def fit(
        cls, rows: DataFrame, label_col: str, classes: int, **params: Any
    ) -> OneVersusRest:
        """Fit the binary models for classes 0 to ``classes - 1`` concurrently."""

        def fit_class(class_id: int) -> LogisticRegressionModel:
            binary_df = train_df.withColumn(
                label_col, (col(label_col) == class_id).cast("double")
            )
            return fit_logistic(binary_df, label_col, **params)

        with cached(rows.select(label_col, VECTOR_COLUMN)) as train_df:
            models = run_concurrently(
                rows.sparkSession,
                [partial(fit_class, class_id) for class_id in range(classes)],
            )
        return cls(
            [model.coefficients.toArray().tolist() for model in models],
            [model.intercept for model in models],
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add per-class log-odds as ``margins`` and their argmax as ``prediction``. Ties go to the lowest class."""
        margins = [
            dot(col("features"), weights) + bias
            for weights, bias in zip(self.weights, self.intercepts)
        ]
        best_class = array_position("margins", array_max("margins")) - 1
        return rows.withColumn("margins", array(*margins)).withColumn(
            "prediction", best_class.cast("int")
        )
