"""Multiclass classifiers other than logistic regression and tree-based models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, count, lit, struct

from tallymill.functions.sampling import DEFAULT_SEED
from tallymill.functions.vectors import dot
from tallymill.learning.data import VECTOR_COLUMN, NoTrainingRows, require_non_empty
from tallymill.plans.bounded import collect_at_most
from tallymill.sources.models import JsonModel

MAX_LABELS = 1_000


def fit_perceptron(
    rows: DataFrame,
    label_col: str,
    layers: Sequence[int],
    max_iterations: int = 100,
    seed: int = DEFAULT_SEED,
) -> MultilayerPerceptronClassificationModel:
    """Fit a multilayer perceptron; ``layers`` lists the sizes from input (features) to output (classes)."""
    estimator = MultilayerPerceptronClassifier(
        featuresCol=VECTOR_COLUMN,
        labelCol=label_col,
        layers=list(layers),
        maxIter=max_iterations,
        seed=seed,
    )
    return estimator.fit(require_non_empty(rows))


@dataclass(frozen=True)
class NaiveBayesModel(JsonModel):
    """Multinomial naive Bayes over non-negative counts.

    Predicts the original label values. MLlib's model predicts label indices, which can differ from the values when
    a label is missing from the training data.
    """

    labels: list[int]
    log_priors: list[float]
    log_chances: list[list[float]]

    @classmethod
    def fit(
        cls, rows: DataFrame, width: int, smoothing: float = 1.0
    ) -> NaiveBayesModel:
        """Fit the model on ``label`` and ``features`` in a single aggregation."""
        feature_sums = array(*[F.sum(col("features")[i]) for i in range(width)])
        label_stats = sorted(
            collect_at_most(
                rows.groupBy("label").agg(count("*"), feature_sums),
                MAX_LABELS,
                "labels",
            )
        )
        if not label_stats:
            raise NoTrainingRows
        labels, label_counts, feature_counts = zip(*label_stats)
        return cls(
            list(labels),
            _smoothed_log_probabilities(label_counts, smoothing),
            [
                _smoothed_log_probabilities(counts, smoothing)
                for counts in feature_counts
            ],
        )

    def predict(self, features: Column) -> Column:
        scores = (
            dot(features, log_probs) + log_prior
            for log_probs, log_prior in zip(self.log_chances, self.log_priors)
        )
        scored_labels = [
            struct(score.alias("score"), lit(label).alias("label"))
            for score, label in zip(scores, self.labels)
        ]
        return array_max(array(*scored_labels))["label"]


def _smoothed_log_probabilities(
    counts: Sequence[float], smoothing: float
) -> list[float]:
    smoothed = np.array(counts) + smoothing
    return np.log(smoothed / smoothed.sum()).tolist()
