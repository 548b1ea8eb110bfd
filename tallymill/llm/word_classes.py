"""Count the words in a corpus and cluster them into classes.

Classes are initialised by sequential exchange clustering of the most frequent words. Exchange moves for all words are
then computed in parallel on the executors (Uszkoreit and Brants, 2008) until convergence. Words and bigrams are never
collected to the driver; each task receives the class assignments, one byte per word eligible for clustering.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, when

from tallymill.llm.coded_corpus import END_TOKEN, Chunk, EncodedCorpus
from tallymill.llm.exchange import (
    END_CLASS,
    FIXED_CLASSES,
    RARE_CLASS,
    context_gains,
    exchange_classes,
    log_likelihood,
)
from tallymill.llm.word_bigrams import AFTER, read_bigrams, store_bigrams
from tallymill.operators.ordering import with_row_number
from tallymill.plans.lineage import (
    checkpoint,
    releasing_shuffles,
    temporary_checkpoints,
)
from tallymill.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

CELL_COUNT_SCHEMA = "cell bigint, count bigint"
MAX_CLASSES = 128

# Move only a fraction of the words per iteration; otherwise neighbouring words would oscillate between classes.
MOVE_FRACTION = 0.8
# Clustering has converged when an iteration moves at most this fraction of the words.
CONVERGENCE_THRESHOLD = 0.005


def classify_words(
    corpus: EncodedCorpus, class_count: int, frequent_words: int, min_count: int
) -> DataFrame:
    """Return ``word``, ``count`` and ``word_class`` for each distinct training token, backed by checkpoints.

    Words seen fewer than ``min_count`` times have too few contexts to cluster reliably and stay in the rare class.
    """
    if not FIXED_CLASSES < class_count <= MAX_CLASSES:
        raise ValueError(
            f"there must be from {FIXED_CLASSES + 1} to {MAX_CLASSES} classes, got {class_count}"
        )
    aggregated_df = (
        corpus.map(_count_words, "word string, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    with releasing_shuffles(aggregated_df):
        counts_df = checkpoint(aggregated_df)
    is_eligible = (col("word") != END_TOKEN) & (col("count") >= min_count)
    vocab_df, vocab_size = with_row_number(
        counts_df.filter(is_eligible), [desc("count"), "word"], "number", FIXED_CLASSES
    )

    with temporary_checkpoints():
        bigrams = store_bigrams(
            corpus, vocab_df, counts_df.agg(F.sum("count")).first()[0] or 0
        )
        classes = _cluster_all_words(
            bigrams,
            _cluster_frequent_words(bigrams, vocab_size, frequent_words, class_count),
            class_count,
        )

    def lookup_classes(word_ids: pa.Array) -> pa.Array:
        return pa.array(classes[word_ids.to_numpy()])

    clustered_df = vocab_df.select(
        "word",
        "count",
        arrow_udf(lookup_classes, "tinyint")("number").alias("word_class"),
    )
    fixed_class = (
        when(col("word") == END_TOKEN, END_CLASS).otherwise(RARE_CLASS).cast("tinyint")
    )
    return clustered_df.union(
        counts_df.filter(~is_eligible).withColumn("word_class", fixed_class)
    )


def collect_dense_counts(sparse_df: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum ``CELL_COUNT_SCHEMA`` rows into a dense array, collecting at most one row per cell to the driver."""
    totals = sparse_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(shape)
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return counts


def to_sparse_counts(counts: np.ndarray) -> dict:
    """Return the non-zero counts as columns matching ``CELL_COUNT_SCHEMA``."""
    cells = np.flatnonzero(counts)
    return {"cell": cells, "count": counts[cells]}


def _count_words(_: int, chunk: Chunk) -> dict:
    counts = np.bincount(chunk.training_codes, minlength=len(chunk.words))
    return {"word": chunk.words.filter(counts > 0), "count": counts[counts > 0]}


def _cluster_frequent_words(
    bigrams: DataFrame, vocab_size: int, frequent_words: int, class_count: int
) -> np.ndarray:
    """Return the initial class per word id, clustering the most frequent words and marking the rest as rare."""
    size = FIXED_CLASSES + min(vocab_size, frequent_words)
    word_to_row = np.full(
        FIXED_CLASSES + vocab_size, RARE_CLASS, np.min_scalar_type(size)
    )
    word_to_row[:size] = np.arange(size)
    return exchange_classes(
        _class_bigram_matrix(bigrams, word_to_row, size), class_count
    ).astype(np.int8)[word_to_row]


def _cluster_all_words(
    bigrams: DataFrame, classes: np.ndarray, class_count: int
) -> np.ndarray:
    """Reassign words to their best class, given the previous iteration's assignments, until convergence.

    The first iteration forces all words out of the rare class, where neighbours would otherwise keep each other stuck.
    A later one that does not improve the likelihood is discarded and halves the move fraction, ensuring termination.
    """
    word_ids, targets = _find_moves(
        bigrams,
        classes,
        _class_bigram_matrix(bigrams, classes, class_count),
        FIXED_CLASSES,
    )
    classes = _apply_moves(classes, word_ids, targets, classes[word_ids] == RARE_CLASS)
    rng = np.random.default_rng(0)
    move_fraction = MOVE_FRACTION
    pair_counts = _class_bigram_matrix(bigrams, classes, class_count)
    while True:
        word_ids, targets = _find_moves(bigrams, classes, pair_counts, RARE_CLASS)
        candidate_classes = _apply_moves(
            classes, word_ids, targets, rng.random(len(word_ids)) < move_fraction
        )
        candidate_counts = _class_bigram_matrix(bigrams, candidate_classes, class_count)
        if log_likelihood(candidate_counts) > log_likelihood(pair_counts):
            classes = candidate_classes
            pair_counts = candidate_counts
        else:
            move_fraction /= 2
        if move_fraction * len(word_ids) <= CONVERGENCE_THRESHOLD * len(classes):
            return classes


def _find_moves(
    bigrams: DataFrame, classes: np.ndarray, pair_counts: np.ndarray, lowest: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ids of words to reassign and their best classes, considering only classes >= ``lowest``."""
    propose = partial(_propose_moves, classes, context_gains(pair_counts), lowest)
    moves = (
        bigrams.mapInArrow(propose, "number int, target tinyint")
        .toArrow()
        .sort_by("number")
    )
    return moves["number"].to_numpy(), moves["target"].to_numpy()


def _apply_moves(
    classes: np.ndarray, word_ids: np.ndarray, targets: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    updated = classes.copy()
    updated[word_ids[mask]] = targets[mask]
    return updated


def _class_bigram_matrix(
    bigrams: DataFrame, classes: np.ndarray, class_count: int
) -> np.ndarray:
    sparse_df = bigrams.mapInArrow(
        partial(_count_class_pairs, classes, class_count), CELL_COUNT_SCHEMA
    )
    return collect_dense_counts(sparse_df, (class_count, class_count))


def _count_class_pairs(
    classes: np.ndarray, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pair_counts = np.zeros(size * size)
    for words, sides, neighbours, counts in read_bigrams(batches):
        cells = classes[words].astype(np.int64) * size + classes[neighbours]
        pair_counts += np.bincount(cells, counts * (sides == AFTER), len(pair_counts))
    yield pa.record_batch(to_sparse_counts(pair_counts.astype(np.int64)))


def _propose_moves(
    classes: np.ndarray,
    gains: np.ndarray,
    lowest: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    num_contexts, class_count = gains.shape
    for words, sides, neighbours, counts in read_bigrams(batches):
        is_new_word = np.diff(words, prepend=-1) != 0
        word_ids = words[is_new_word]
        cells = (
            (np.cumsum(is_new_word) - 1) * num_contexts
            + sides * class_count
            + classes[neighbours]
        )
        context_counts = np.bincount(
            cells, counts, len(word_ids) * num_contexts
        ).reshape(-1, num_contexts)
        # Round so that classes with equal gain tie exactly, regardless of summation order.
        best_classes = lowest + (context_counts @ gains[:, lowest:]).round(6).argmax(
            axis=1
        )
        should_move = (best_classes != classes[word_ids]) & (word_ids >= FIXED_CLASSES)
        yield pa.record_batch(
            {
                "number": word_ids[should_move].astype(np.int32),
                "target": best_classes[should_move].astype(np.int8),
            }
        )
