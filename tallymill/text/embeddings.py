"""Word embeddings learned from co-occurrence counts, and mean-pooled document embeddings."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    transform,
)

from tallymill.functions.generators import eval_once
from tallymill.functions.numbers import safe_divide
from tallymill.functions.vectors import literal_array, total
from tallymill.operators.joins import LookupTable
from tallymill.text.tokens import count_terms

CONTEXT_BUCKETS = 512


def learn_word_vectors(
    documents: DataFrame, size: int, window: int = 5, num_buckets: int = CONTEXT_BUCKETS
) -> DataFrame:
    """Learn a ``size``-dimensional ``vector`` for each distinct ``word`` in the documents' ``tokens``.

    Skip-gram training implicitly factorises the pointwise mutual information (PMI) matrix (Levy and Goldberg, 2014);
    this function factorises it from counts. Context words are hashed into ``num_buckets`` buckets, and the principal
    axes of the buckets' positive PMI matrix are computed. A word's vector is the mean projection onto those axes of
    all tokens within ``window`` positions of it. This takes two passes over the data, and only the bucket
    co-occurrence counts are collected to the driver.
    """
    if not 0 < size < num_buckets:
        raise ValueError(
            f"the size must be positive and below the number of buckets, got {size}"
        )
    contexts = transform("tokens", lambda token: pmod(F.hash(token), lit(num_buckets)))
    hashed = documents.select("tokens", eval_once(contexts).alias("contexts"))
    axes = _principal_axes(_count_cooccurrences(hashed, window, num_buckets), size)

    # Positions outside the document map to an extra padding bucket with a zero vector.
    neighbour_cols = {
        f"neighbour_{index}": coalesce(
            get("contexts", col("at") + offset), lit(num_buckets)
        )
        for index, offset in enumerate([*range(-window, 0), *range(1, window + 1)])
    }

    def sum_over_neighbours(bucket_values: np.ndarray) -> Column:
        values = literal_array([*bucket_values, 0.0])
        return F.sum(total([values[col(name)] for name in neighbour_cols]))

    occurrences = hashed.select(
        "contexts", posexplode("tokens").alias("at", "word")
    ).withColumns(neighbour_cols)
    neighbour_count = sum_over_neighbours(np.ones(num_buckets))
    return occurrences.groupBy("word").agg(
        array(
            *[safe_divide(sum_over_neighbours(axis), neighbour_count) for axis in axes]
        ).alias("vector")
    )


def embed_documents(
    documents: DataFrame, word_vectors: DataFrame, size: int
) -> DataFrame:
    """Return each ``doc_id`` with its token count (``tokens``) and mean word ``vector``, all zeros if it has no tokens."""
    # Pad with an empty term, which has no vector, so that documents without tokens still produce a row.
    padded = documents.select(
        "doc_id",
        F.size("tokens").alias("length"),
        array_append("tokens", "").alias("tokens"),
    )
    terms = LookupTable(
        word_vectors.withColumnRenamed("word", "term"), ["term"]
    ).join_to(count_terms(padded), "left")
    vector = col("vector")
    term_count = col("term_count")
    doc_length = F.max("length").cast("bigint")
    means = [
        safe_divide(F.sum(vector[dim] * term_count), doc_length) for dim in range(size)
    ]
    return terms.groupBy("doc_id").agg(
        doc_length.alias("tokens"), array(*means).alias("vector")
    )


def _count_cooccurrences(
    hashed: DataFrame, window: int, num_buckets: int
) -> np.ndarray:
    """Return the symmetric matrix of bucket co-occurrence counts within ``window`` tokens."""
    right_context = explode(F.slice("contexts", col("at") + 2, window))
    cells = (
        hashed.select("contexts", posexplode("contexts").alias("at", "bucket"))
        .select("bucket", right_context.alias("other"))
        .groupBy((col("bucket") * num_buckets + col("other")).alias("cell"))
        .count()
        .toArrow()
    )
    counts = np.bincount(
        cells["cell"].to_numpy(), cells["count"].to_numpy(), num_buckets**2
    ).reshape(num_buckets, num_buckets)
    return counts + counts.T


def _principal_axes(counts: np.ndarray, size: int) -> np.ndarray:
    """Return the top ``size`` principal axes of the positive PMI matrix, one row per axis and one column per bucket."""
    expected = np.outer(counts.sum(axis=0), counts.sum(axis=0)) / max(counts.sum(), 1)
    lift = np.divide(
        counts, expected, out=np.ones_like(expected), where=counts > expected
    )
    eigenvalues, eigenvectors = np.linalg.eigh(np.log(lift))
    top_indices = np.argsort(-np.abs(eigenvalues))[:size]
    axes = (eigenvectors * np.sqrt(np.abs(eigenvalues))).T[top_indices]
    return axes * np.sign([[axis[np.abs(axis).argmax()]] for axis in axes])
