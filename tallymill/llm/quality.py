"""Document quality classifier trained with positive-unlabelled (PU) learning on trusted documents and web text.

A logistic model minimises the non-negative PU risk of Kiryo et al. (2017). This requires the class prior (the fraction
of good documents in the unlabelled text), which is estimated with the best-bin method of Garg et al. (2021).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, exp, floor, lit, when

from tallymill.functions.sampling import deterministic_uniform
from tallymill.functions.text import has_content
from tallymill.llm.adam import Adam
from tallymill.llm.documents import document_id, document_key, document_text
from tallymill.llm.text_features import style_features
from tallymill.plans.arrays import as_matrix
from tallymill.plans.lineage import checkpoint_with_metrics

STEPS, RATE, RIDGE = 400, 0.1, 1e-4
SCORE_BINS = 1000

# Failure probability of the confidence bound used to estimate the class prior.
PRIOR_RISK = 0.1


@dataclass(frozen=True)
class QualityModel:
    """Logistic model over style features. ``prior`` is the fraction of good documents assumed during training."""

    weights: tuple[float, ...]
    bias: float
    prior: float

    def score(self, text: Column) -> Column:
        """Return a quality score from 0 to 1, where higher is better. Null or blank text scores 0."""
        return self.score_features(_features(text))

    def score_features(self, features: Column) -> Column:
        terms = (features[i] * weight for i, weight in enumerate(self.weights))
        return when(features.isNull(), 0.0).otherwise(
            1 / (1 + exp(-reduce(add, terms, lit(self.bias))))
        )


def score_quality(
    docs: DataFrame,
    trusted: DataFrame,
    training: Column | None = None,
    sample_size: int = 20_000,
) -> tuple[DataFrame, QualityModel]:
    """Return ``doc_id`` and ``score`` for every row of ``docs``, along with the fitted model.

    ``trusted`` lists the ``doc_id`` of known good documents. Rows matching ``training`` (all by default) form the
    unlabelled set, and the trusted rows among them are the positives. Weights are fitted on at most ``sample_size``
    rows from each set, while the prior is estimated from corpus-wide counts. Texts are read once.

    Null or blank texts score 0 and are excluded from training. Long texts are not truncated. Duplicate rows are
    preserved and get the same score. Rows with a null id are unlabelled. If there are no positives, all non-blank
    texts score 0.5. Empty input returns no rows. Other columns are ignored, regardless of name.
    """
    features_df = docs.select(
        document_id(),
        document_key(),
        _features(document_text()).alias("features"),
        lit(True if training is None else training).eqNullSafe(True).alias("training"),
    )
    is_training_row = col("training") & col("features").isNotNull()
    labelled_df = features_df.join(
        trusted.select(document_id(), lit(True).alias("trusted")).distinct(),
        "doc_id",
        "left",
    )
    examples_df, counts = checkpoint_with_metrics(
        labelled_df.select(
            "doc_id",
            "features",
            deterministic_uniform("doc_key").alias("draw"),
            is_training_row.alias("unlabelled"),
            (is_training_row & col("trusted").isNotNull()).alias("positive"),
        ),
        positive=count_if("positive"),
        unlabelled=count_if("unlabelled"),
    )
    model = QualityModel((), 0.0, 0.5)
    if counts["positive"]:
        positives, unlabelled = (
            _sample(examples_df.filter(label), count, sample_size)
            for label, count in counts.items()
        )
        prior = estimate_prior(
            *_score_histograms(examples_df, fit_ranker(positives, unlabelled))
        )
        model = fit_non_negative_pu(positives, unlabelled, prior)
    return (
        examples_df.select(
            "doc_id", model.score_features(col("features")).alias("score")
        ),
        model,
    )


def fit_non_negative_pu(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> QualityModel:
    """Minimise ``prior * R(positives, good) + max(0, R(unlabelled, bad) - prior * R(positives, bad))``.

    The difference inside ``max`` is an unbiased estimate of the risk on bad documents. A negative value indicates
    overfitting, so that step performs gradient ascent on the difference instead of descent on the full objective.
    """

    def loss_gradients(
        positive_logits: np.ndarray, unlabelled_logits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if (
            np.logaddexp(0, unlabelled_logits).mean()
            < prior * np.logaddexp(0, positive_logits).mean()
        ):
            return prior * _sigmoid(positive_logits), -_sigmoid(unlabelled_logits)
        return np.full(len(positive_logits), -prior), _sigmoid(unlabelled_logits)

    return QualityModel(
        *_run_gradient_descent(positives, unlabelled, loss_gradients), prior
    )


def fit_ranker(positives: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """Fit a positive-vs-unlabelled classifier, which ranks documents by quality without needing the prior."""
    return QualityModel(
        *_run_gradient_descent(
            positives,
            unlabelled,
            lambda pos_logits, unl_logits: (
                -_sigmoid(-pos_logits),
                _sigmoid(unl_logits),
            ),
        ),
        0.5,
    )


def estimate_prior(positive_hist: np.ndarray, unlabelled_hist: np.ndarray) -> float:
    """Estimate the fraction of good documents in the unlabelled set from histograms in ascending score order.

    Above a threshold that no bad document reaches, the unlabelled tail fraction equals the prior times the positive
    tail fraction. The threshold is chosen to minimise the upper confidence bound on their ratio.
    """
    tails = [
        np.cumsum(counts[::-1]) / counts.sum()
        for counts in (positive_hist, unlabelled_hist)
    ]
    positive_tail, unlabelled_tail = (tail[tails[0] > 0] for tail in tails)
    error_bound = sum(
        math.sqrt(math.log(4 / PRIOR_RISK) / (2 * counts.sum()))
        for counts in (positive_hist, unlabelled_hist)
    )
    best_bin = np.argmin((unlabelled_tail + error_bound) / positive_tail)
    return float(unlabelled_tail[best_bin] / positive_tail[best_bin])


def _features(text: Column) -> Column:
    return when(has_content(text), style_features(coalesce(text, lit(""))))


def _sample(df: DataFrame, row_count: int, sample_size: int) -> np.ndarray:
    """Collect features of the ``sample_size`` rows with the lowest ``draw``, pre-filtering to limit data transfer."""
    sample_df = (
        df.filter(col("draw") < (2 * sample_size + 100) / row_count)
        .orderBy("draw")
        .limit(sample_size)
    )
    return as_matrix(
        sample_df.select("features").toArrow()["features"].combine_chunks()
    ).astype(np.float64)


def _score_histograms(df: DataFrame, ranker: QualityModel) -> np.ndarray:
    """Return histograms of the ranker's scores for the positive and unlabelled rows."""
    binned = df.filter("unlabelled").groupBy(
        floor(ranker.score_features(col("features")) * SCORE_BINS)
    )
    histograms = np.zeros((2, SCORE_BINS + 1))
    for score_bin, *counts in binned.agg(count_if("positive"), F.count("*")).collect():
        histograms[:, score_bin] = counts
    return histograms


def _run_gradient_descent(
    positives: np.ndarray, unlabelled: np.ndarray, loss_gradients: Callable
) -> tuple[tuple[float, ...], float]:
    """Fit the weights and bias. ``loss_gradients`` returns the loss gradients with respect to each set's logits."""
    mean = unlabelled.mean(axis=0)
    scale = unlabelled.std(axis=0) + 1e-3
    inputs = [
        np.column_stack([(x - mean) / scale, np.ones(len(x))])
        for x in (positives, unlabelled)
    ]
    weights = np.zeros(len(mean) + 1)
    optimiser = Adam([weights], RATE, STEPS)
    for _ in range(STEPS):
        logit_grads = loss_gradients(*(x @ weights for x in inputs))
        gradient = sum(grad @ x / len(x) for grad, x in zip(logit_grads, inputs))
        optimiser.step([gradient + RIDGE * np.append(weights[:-1], 0)])
    raw_weights = weights[:-1] / scale
    return tuple(raw_weights.tolist()), float(weights[-1] - raw_weights @ mean)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
