"""Vectorised online variational Bayes for latent Dirichlet allocation (LDA) over a small vocabulary.

MLlib runs inference one document at a time, so overhead dominates on short vectors. Here each task processes a whole
batch with matrix products, and Spark sums the sufficient statistics. The update rules and seeded sampling match
MLlib's, so the model is identical up to floating-point rounding.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.mllib.common import _py2java
from pyspark.mllib.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tallymill.plans.arrays import as_matrix
from tallymill.plans.lineage import cached
from tallymill.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Initial weights are sampled from a gamma distribution with this shape and a mean of 1.
INIT_GAMMA_SHAPE = 100.0

# A document has converged once the mean absolute change in its topic weights is at most this value.
TOLERANCE = 1e-3

# Small enough for each chunk's matrices to fit in the CPU cache.
DOCUMENTS_PER_STEP = 2_000

# Bernoulli numbers B2, B4, ... for the asymptotic series of the digamma and trigamma functions.
BERNOULLI_NUMBERS = (1 / 6, -1 / 30, 1 / 42, -1 / 30, 5 / 66, -691 / 2730, 7 / 6)


def fit_online_lda(estimator: LDA, documents: DataFrame) -> LocalLDAModel:
    """Fit the same model as ``estimator.fit``, assuming online LDA, default priors and a subsampling rate of 1."""
    spark = documents.sparkSession
    num_topics = estimator.getK()
    rng = spark._jvm.java.util.Random(estimator.getSeed())
    with cached(
        documents.select(
            vector_to_array(col(estimator.getFeaturesCol())).alias("counts")
        )
    ) as counts:
        vocab_size = len(counts.first()[0])
        num_partitions = counts.rdd.getNumPartitions()
        weights = _sample_initial_weights(
            spark, rng.nextLong(), num_topics * vocab_size
        ).reshape(num_topics, vocab_size)
        prior, num_updates = np.full(num_topics, 1 / num_topics), 0
        for _ in range(estimator.getMaxIter()):
            sample_df = counts.sample(
                withReplacement=True, fraction=1.0, seed=rng.nextLong()
            )
            if sample_df.isEmpty():
                continue
            seed, num_updates = rng.nextLong(), num_updates + 1
            initial_weights = np.array(
                [
                    _sample_initial_weights(spark, seed + i, num_topics)
                    for i in range(num_partitions)
                ]
            )
            exp_elog_beta = np.exp(_dirichlet_expectation(weights.T)).T
            stats = _aggregate_sufficient_stats(
                sample_df, exp_elog_beta, prior, initial_weights
            )
            (num_non_empty_docs,), log_mixture_sum, term_stats = np.split(
                stats, [1, 1 + num_topics]
            )
            if num_non_empty_docs:
                lr = (
                    estimator.getLearningOffset() + num_updates
                ) ** -estimator.getLearningDecay()
                weights = (1 - lr) * weights + lr * (
                    term_stats.reshape(num_topics, vocab_size) * exp_elog_beta
                    + 1 / num_topics
                )
                prior = _update_prior(prior, log_mixture_sum / num_non_empty_docs, lr)
    return _build_lda_model(spark, estimator, weights, prior)


def _sample_initial_weights(spark: SparkSession, seed: int, size: int) -> np.ndarray:
    distributions = spark._jvm.breeze.stats.distributions
    rng = spark._jvm.org.apache.commons.math3.random.MersenneTwister(seed)
    gamma = distributions.Gamma(
        INIT_GAMMA_SHAPE, 1 / INIT_GAMMA_SHAPE, distributions.RandBasis(rng)
    )
    return np.array(gamma.sample(size).mkString(",").split(","), dtype=float)


def _build_lda_model(
    spark: SparkSession, estimator: LDA, weights: np.ndarray, prior: np.ndarray
) -> LocalLDAModel:
    (num_topics, vocab_size), spark_pkg = weights.shape, spark._jvm.org.apache.spark
    model_args = (
        DenseMatrix(vocab_size, num_topics, weights.ravel()),
        DenseVector(prior),
        1 / num_topics,
        INIT_GAMMA_SHAPE,
    )
    mllib_model = spark_pkg.mllib.clustering.LocalLDAModel(
        *[_py2java(spark.sparkContext, arg) for arg in model_args]
    )
    model = LocalLDAModel(
        spark_pkg.ml.clustering.LocalLDAModel(
            estimator.uid, vocab_size, mllib_model, spark._jsparkSession
        )
    )
    return model.copy(estimator.extractParamMap())


def _aggregate_sufficient_stats(
    counts: DataFrame, chances: np.ndarray, prior: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    compute_stats = partial(_compute_sufficient_stats, chances, prior, starts)
    batch_stats = counts.withColumn("task", spark_partition_id()).mapInArrow(
        compute_stats, "place bigint, value double"
    )
    return (
        batch_stats.groupBy("place")
        .agg(F.sum("value").alias("sum"))
        .toArrow()
        .sort_by("place")["sum"]
        .to_numpy()
    )


def _compute_sufficient_stats(
    chances: np.ndarray,
    prior: np.ndarray,
    starts: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's non-empty document count, sum of expected log mixtures, and topic-term statistics."""
    for batch in filter(len, batches):
        counts = as_matrix(batch["counts"])
        counts = counts[counts.any(axis=1)].T
        log_mixtures = _dirichlet_expectation(
            _infer_topic_weights(
                counts, chances, prior, starts[batch["task"][0].as_py()]
            )
        )
        mixtures = np.exp(log_mixtures)
        term_stats = mixtures @ _divide_by_expected(counts, chances, mixtures).T
        stats = np.concatenate(
            [[counts.shape[1]], log_mixtures.sum(axis=1), term_stats.ravel()]
        )
        yield pa.record_batch({"place": np.arange(len(stats)), "value": stats})


def _infer_topic_weights(
    counts: np.ndarray,
    chances: np.ndarray,
    prior: np.ndarray,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Infer topic weights for the documents (columns of ``counts``), checking convergence per document."""
    weights = np.tile(initial_weights[:, None], counts.shape[1])
    is_active = np.ones(counts.shape[1], bool)
    while len(active_indices := np.flatnonzero(is_active)):
        for start in range(0, len(active_indices), DOCUMENTS_PER_STEP):
            chunk = active_indices[start : start + DOCUMENTS_PER_STEP]
            previous = weights.take(chunk, axis=1)
            mixtures = np.exp(_dirichlet_expectation(previous))
            updated = (
                mixtures
                * (chances @ _divide_by_expected(counts[:, chunk], chances, mixtures))
                + prior[:, None]
            )
            weights[:, chunk], is_active[chunk] = (
                updated,
                np.abs(updated - previous).sum(axis=0) / len(prior) > TOLERANCE,
            )
    return weights


def _divide_by_expected(
    counts: np.ndarray, chances: np.ndarray, mixtures: np.ndarray
) -> np.ndarray:
    return counts / ((mixtures.T @ chances).T + 1e-100)


def _update_prior(
    prior: np.ndarray, mean_log_mixture: np.ndarray, lr: float
) -> np.ndarray:
    """Apply one damped Newton step to the document-topic prior, provided all its components stay positive."""
    gradient = mean_log_mixture - _dirichlet_expectation(prior)
    hessian_diag = -_trigamma(prior)
    correction = (gradient / hessian_diag).sum() / (
        1 / _trigamma(prior.sum()) + (1 / hessian_diag).sum()
    )
    new_prior = prior - lr * (gradient - correction) / hessian_diag
    return new_prior if (new_prior > 0).all() else prior


def _dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    """Compute E[log(theta)] with theta ~ Dirichlet(alpha), for each column of ``alpha``."""
    digammas = _digamma(np.concatenate([alpha, alpha.sum(axis=0, keepdims=True)]))
    return digammas[:-1] - digammas[-1]


def _digamma(x: np.ndarray) -> np.ndarray:
    """Compute digamma as the asymptotic series at x + 6 minus the reciprocals of x to x + 5, summed in three pairs."""
    shifted, product = x + 6, x * (x + 5)
    inverse_square = 1 / (shifted * shifted)
    series = np.zeros_like(x)
    for order in range(len(BERNOULLI_NUMBERS), 0, -1):
        series += BERNOULLI_NUMBERS[order - 1] / (2 * order)
        series *= inverse_square
    return (
        np.log(shifted)
        - 0.5 / shifted
        - series
        - (2 * x + 5) * (1 / product + 1 / (product + 4) + 1 / (product + 6))
    )


def _trigamma(x: np.ndarray) -> np.ndarray:
    shifted = x + 6
    series = sum(
        bernoulli / shifted ** (2 * order + 1)
        for order, bernoulli in enumerate(BERNOULLI_NUMBERS, 1)
    )
    return (
        1 / shifted
        + 0.5 / shifted**2
        + series
        + sum(1 / (x + offset) ** 2 for offset in range(6))
    )
