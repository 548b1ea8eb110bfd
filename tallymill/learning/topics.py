"""Topic modelling with latent Dirichlet allocation (LDA), on the term-count vectors in ``VECTOR_COLUMN``."""

import numpy as np
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, log, try_divide, when, zip_with

from tallymill.functions.generators import eval_once
from tallymill.functions.sampling import DEFAULT_SEED
from tallymill.functions.vectors import literal_array, array_sum, total
from tallymill.learning.data import VECTOR_COLUMN, require_non_empty
from tallymill.learning.online_topics import fit_online_lda
from tallymill.plans.workspace import enable_checkpoints

# Maximum vocabulary size for batched inference on dense matrices. Larger vocabularies give mostly sparse vectors.
MAX_DENSE_TERMS = 500


def fit_lda(
    documents: DataFrame,
    topics: int,
    iterations: int,
    optimizer: str = "online",
    seed: int = DEFAULT_SEED,
) -> LDAModel:
    """Fit an LDA model with ``online`` variational Bayes, which shuffles only topic statistics, or with ``em``.

    Each online iteration samples a corpus-sized batch with replacement, so updates are damped much less than with
    MLlib's defaults.
    """
    enable_checkpoints(documents.sparkSession)
    estimator = LDA(
        featuresCol=VECTOR_COLUMN,
        topicDistributionCol="mixture",
        k=topics,
        maxIter=iterations,
        optimizer=optimizer,
        subsamplingRate=1.0,
        learningOffset=0.1,
        seed=seed,
    )
    vocab_size = len(require_non_empty(documents).select(VECTOR_COLUMN).first()[0])
    if optimizer == "online" and vocab_size <= MAX_DENSE_TERMS:
        return fit_online_lda(estimator, documents)
    return estimator.fit(documents)


def term_probabilities(model: LDAModel) -> np.ndarray:
    """Return the topic-term probability matrix, with one row per topic."""
    weights = model.topicsMatrix().toArray().T
    return weights / weights.sum(axis=1, keepdims=True)


def top_terms(
    model: LDAModel, num_terms: int
) -> list[tuple[int, list[int], list[float]]]:
    """Return each topic's index, its ``num_terms`` most probable terms and their probabilities."""
    probabilities = term_probabilities(model)
    top_indices = np.argsort(-probabilities, axis=1, kind="stable")[:, :num_terms]
    return [
        (topic, terms.tolist(), probabilities[topic, terms].tolist())
        for topic, terms in enumerate(top_indices)
    ]


def infer_document_topics(model: LDAModel, documents: DataFrame) -> DataFrame:
    """Replace the term counts with their total (``words``), the topic ``mixture`` and its ``log_likelihood``."""
    probs_by_term = array(
        *[literal_array(term_probs) for term_probs in term_probabilities(model).T]
    )

    def term_log_likelihood(count: Column, term_probs: Column) -> Column:
        return count * log(
            total(
                [
                    col("mixture")[topic] * term_probs[topic]
                    for topic in range(model.getK())
                ]
            )
        )

    word_count = array_sum(col("features"))
    log_likelihood = when(
        word_count > 0,
        array_sum(zip_with("features", probs_by_term, term_log_likelihood)),
    ).otherwise(0.0)
    return (
        model.transform(documents)
        .withColumn("mixture", eval_once(vector_to_array(col("mixture"))))
        .withColumns({"words": word_count, "log_likelihood": log_likelihood})
        .drop("features", VECTOR_COLUMN)
    )


def perplexity(log_likelihood: Column, word_count: Column) -> Column:
    """Return the per-word perplexity, or null if ``word_count`` is zero."""
    return exp(-try_divide(log_likelihood, word_count))
