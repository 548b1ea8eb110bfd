"""A class-based n-gram language model (Brown et al., 1992) for scoring document fluency.

``P(word | history) = P(class | previous classes) * P(word | class)``. Transition probabilities use Witten-Bell
interpolation with lower-order models. Emission probabilities use add-one smoothing, including for the unknown word,
so the model has the same support as the add-one unigram baseline reported alongside it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from tallymill.llm.batches import (
    SLICE_BYTES,
    get_byte_buffer,
    group_sums,
    iter_slices,
    make_text_udf,
)
from tallymill.llm.coded_corpus import CHUNK_BYTES, Chunk, EncodedCorpus
from tallymill.llm.exchange import END_CLASS, RARE_CLASS
from tallymill.llm.word_classes import (
    CELL_COUNT_SCHEMA,
    classify_words,
    collect_dense_counts,
    to_sparse_counts,
)
from tallymill.plans.lineage import checkpoint
from tallymill.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class ClassNgramModel:
    """A trained class-based n-gram model.

    ``vocabulary`` has columns ``word``, ``count`` and ``word_class``. ``transitions`` is indexed by history, then class.
    """

    vocabulary: DataFrame
    train_tokens: int
    class_masses: np.ndarray
    transitions: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Score new documents, returning the same columns as ``score_fluency``."""
        return self.score_tagged(_tag_corpus(EncodedCorpus(docs), self.vocabulary))

    def score_tagged(self, tagged: DataFrame) -> DataFrame:
        # Each token contributes log10(count + 1), already summed in log_counts, plus this log weight.
        weights = np.log10(
            self.transitions.clip(min=1e-300) / np.maximum(self.class_masses, 1)
        )
        score = col("log_counts") + make_text_udf(
            partial(_sum_weights, weights), "double"
        )(col("classes"))
        token_count = length("classes").cast("bigint")
        return tagged.select(
            "doc_id",
            token_count.alias("n_tokens"),
            "n_known",
            lit(self.train_tokens).cast("bigint").alias("train_tokens"),
            (
                col("log_counts") - token_count * math.log10(self.class_masses.sum())
            ).alias("base_score"),
            score.alias("score"),
        ).withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def score_fluency(
    docs: DataFrame,
    training: Column | None = None,
    class_count: int = 64,
    order: int = 2,
    frequent_words: int = 1000,
    min_count: int = 5,
    chunk_bytes: int = CHUNK_BYTES,
) -> tuple[DataFrame, ClassNgramModel]:
    """Train a model on the rows where ``training`` is true (all rows by default) and score every row with it.

    Text is split on ASCII whitespace, ASCII-lowercased and terminated with an end token. Returns the scores and the
    model. The scores have ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, the log10
    probabilities ``base_score`` (unigram baseline) and ``score``, and ``perplexity``. ``frequent_words`` only sets how
    many words exchange clustering reassigns one at a time during initialisation; after that, all words seen at least
    ``min_count`` times are reassigned until their classes converge.

    A null or empty text is a single end token. Long texts are not truncated. Duplicate rows and rows with null ids are
    counted and each produce an output row. Frequency ties are broken lexicographically. With no training rows, every
    token maps to the unknown word and both scores are 0. Empty input returns no rows. Other columns are ignored,
    regardless of name.
    """
    corpus = EncodedCorpus(docs, training, chunk_bytes)
    vocabulary = classify_words(corpus, class_count, frequent_words, min_count)
    smoothed_counts = vocabulary.select(
        col("word_class").alias("cell"), (col("count") + 1).alias("count")
    )
    class_masses = collect_dense_counts(smoothed_counts, (class_count,))
    class_masses[RARE_CLASS] += 1

    tagged = checkpoint(_tag_corpus(corpus, vocabulary))
    shape = (class_count,) * order
    partial_counts = (
        tagged.filter("training")
        .select("classes")
        .mapInArrow(partial(_count_ngrams, shape), CELL_COUNT_SCHEMA)
    )
    ngram_counts = collect_dense_counts(partial_counts, shape)
    model = ClassNgramModel(
        vocabulary,
        int(ngram_counts.sum()),
        class_masses,
        interpolate_transitions(ngram_counts, class_masses),
    )
    return model.score_tagged(tagged), model


def interpolate_transitions(
    ngram_counts: np.ndarray, class_masses: np.ndarray
) -> np.ndarray:
    """Compute transition probabilities with Witten-Bell interpolation.

    For each history, the lower-order model is weighted by the number of distinct successors observed.
    """
    if ngram_counts.ndim == 1:
        return class_masses / class_masses.sum()
    successor_counts = np.maximum(
        np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
    )
    lower_order = interpolate_transitions(ngram_counts.sum(axis=0), class_masses)
    return (ngram_counts + successor_counts * lower_order) / (
        ngram_counts.sum(axis=-1, keepdims=True) + successor_counts
    )


def _tag_corpus(corpus: EncodedCorpus, vocabulary: DataFrame) -> DataFrame:
    """Encode each document as one class byte per token, and precompute the aggregates that depend on its words."""
    schema = "doc_id bigint, training boolean, n_known bigint, log_counts double, classes binary"
    return corpus.map_with(vocabulary, _tag_chunk, schema)


def _tag_chunk(chunk: Chunk, known: pa.Table) -> dict:
    counts = np.zeros(len(chunk.words))
    classes = np.full(len(chunk.words), RARE_CLASS, np.uint8)
    codes = known["code"].to_numpy()
    counts[codes], classes[codes] = (
        known["count"].to_numpy(),
        known["word_class"].to_numpy(),
    )
    buffers = [
        None,
        pa.py_buffer(chunk.bounds.astype(np.int32)),
        pa.py_buffer(classes[chunk.codes]),
    ]
    return {
        "doc_id": chunk.doc_ids,
        "training": chunk.training,
        "n_known": group_sums((counts > 0)[chunk.codes], chunk.bounds),
        "log_counts": group_sums(np.log10(counts + 1)[chunk.codes], chunk.bounds),
        "classes": pa.Array.from_buffers(pa.binary(), len(chunk.doc_ids), buffers),
    }


def _ngram_indices(classes: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
    """Return the flat index of each token's n-gram, padding the history with ``END_CLASS`` at document starts."""
    indices = classes.astype(np.int64)
    prev_classes = np.roll(classes, 1)
    for lag in range(1, len(shape)):
        indices += prev_classes * np.int64(shape[0] ** lag)
        prev_classes = np.where(
            prev_classes == END_CLASS, END_CLASS, np.roll(classes, lag + 1)
        )
    return indices


def _count_ngrams(
    shape: tuple[int, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(math.prod(shape), np.int64)
    for batch in batches:
        for row_slice in iter_slices(batch["classes"], SLICE_BYTES):
            counts += np.bincount(
                _ngram_indices(get_byte_buffer(batch["classes"][row_slice])[0], shape),
                minlength=len(counts),
            )
    yield pa.record_batch(to_sparse_counts(counts))


def _sum_weights(weights: np.ndarray, tagged: pa.Array) -> pa.Array:
    classes, offsets = get_byte_buffer(tagged)
    return pa.array(
        group_sums(weights.ravel()[_ngram_indices(classes, weights.shape)], offsets)
    )
