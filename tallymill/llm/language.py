"""Language identification with a byte-level convolutional network, applied to every window of every text."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    greatest,
    isnotnull,
    length,
    lit,
    struct,
    substring,
    when,
)

from tallymill.functions.sampling import deterministic_uniform
from tallymill.llm.batches import (
    lengths_to_offsets,
    get_byte_buffer,
    group_sums,
    offsets_to_group_ids,
    make_text_udf,
)
from tallymill.llm.byte_network import PADDING, WINDOW_BYTES, ByteNetwork, train_network
from tallymill.llm.documents import document_id, document_text
from tallymill.operators.joins import LookupTable
from tallymill.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"
WINDOWS_PER_EXAMPLE = 8


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier over ``languages``. ``network`` is None if there was no training data."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def predict(self, text: Column) -> Column:
        """Return a struct of the top language (``lang_pred``) and its mean probability over all bytes (``score``).

        Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model is untrained.
        """
        if self.network is None:
            return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
        predict_udf = make_text_udf(
            partial(_predict, self.network, self.languages),
            "lang_pred string, score double",
        )
        return predict_udf(when(_has_letter(text), text).otherwise(""))


def fit_language_model(
    docs: DataFrame,
    sample_size: int = 8000,
    windows_per_example: int = WINDOWS_PER_EXAMPLE,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``sample_size`` documents, roughly balanced across languages.

    Rows with no language or no letters are skipped, and texts are deduplicated. The sample depends only on the texts
    and their languages, not on ids, row order, partitioning or the number of duplicates. Each sampled text yields up
    to ``windows_per_example`` evenly spaced 64-byte windows.
    """
    if windows_per_example < 1:
        raise ValueError(
            f"an example needs at least one window, got {windows_per_example}"
        )
    labelled = docs.select(col("lang").cast("string").alias("lang"), document_text())
    valid_docs = labelled.filter(
        isnotnull("lang") & _has_letter(col("text"))
    ).withColumn("draw", deterministic_uniform("text"))
    counts = valid_docs.groupBy("lang").agg(
        count("*").alias("rows"), count_distinct("draw").alias("texts")
    )
    counts_lookup = LookupTable(counts, ["lang"], load="rows")
    # The uniform draw times the language's distinct text count approximates the text's rank in a random permutation.
    ranked = counts_lookup.join_to(valid_docs).withColumn(
        "rank", col("draw") * col("texts")
    )
    examples = (
        ranked.filter(col("rank") < sample_size / max(counts_lookup.count, 1))
        .select(
            "rank",
            "lang",
            _evenly_spaced_windows(
                col("text").cast("binary"), windows_per_example
            ).alias("windows"),
        )
        .distinct()
        .orderBy("rank", "lang")
        .limit(sample_size)
        .collect()
    )
    if not examples:
        return LanguageModel((), None)
    label_ids = {
        language: index
        for index, language in enumerate(sorted({row["lang"] for row in examples}))
    }
    windows, _, _ = split_into_windows(
        pa.array(
            [bytes(window).lower() for row in examples for window in row["windows"]]
        )
    )
    labels = np.array(
        [label_ids[row["lang"]] for row in examples for _ in row["windows"]]
    )
    return LanguageModel(
        tuple(label_ids), train_network(windows, labels, len(label_ids))
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, without a shuffle.

    Null and empty texts get ``und``, long texts are not truncated, and ties go to the language that sorts first.
    Duplicate rows and rows with null ids each produce an output row. Empty input returns no rows. Other columns are
    ignored, regardless of their names.
    """
    return docs.select(
        document_id(), model.predict(document_text()).alias("found")
    ).select("doc_id", "found.*")


def keep_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Filter to rows identified as a known language with a score of at least ``min_score``, keeping all columns.

    An untrained model cannot classify, so it only drops texts that are null or contain no letters.
    """
    if model.network is None:
        return docs.filter(_has_letter(document_text()))
    prediction = model.predict(document_text())
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into padded windows. Returns the windows, their unpadded lengths and per-text window offsets."""
    data, byte_offsets = get_byte_buffer(texts)
    text_lengths = np.diff(byte_offsets)
    offsets = lengths_to_offsets(-(-text_lengths // WINDOW_BYTES))
    text_ids = offsets_to_group_ids(offsets)
    window_lengths = np.minimum(
        text_lengths[text_ids]
        - (np.arange(offsets[-1]) - offsets[text_ids]) * WINDOW_BYTES,
        WINDOW_BYTES,
    )
    windows = np.full((offsets[-1], WINDOW_BYTES), PADDING, np.uint8)
    windows[np.arange(WINDOW_BYTES) < window_lengths[:, None]] = data
    return windows, window_lengths, offsets


def _predict(
    network: ByteNetwork, languages: tuple[str, ...], texts: pa.Array
) -> pa.StructArray:
    windows, window_lengths, offsets = split_into_windows(pc.ascii_lower(texts))
    votes = group_sums(
        network.probabilities(windows) * window_lengths[:, None], offsets
    )
    totals = votes.sum(axis=1)
    labels = pa.array([*languages, UNDETERMINED]).take(
        np.where(totals > 0, votes.argmax(axis=1), len(languages))
    )
    scores = votes.max(axis=1) / np.where(totals > 0, totals, 1)
    return pa.StructArray.from_arrays(
        [labels, pa.array(scores)], ["lang_pred", "score"]
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _evenly_spaced_windows(data: Column, window_count: int) -> Column:
    """Return up to ``window_count`` distinct windows, evenly spaced from the start of a text to its end."""
    stride = greatest(length(data) - WINDOW_BYTES, lit(0)) / max(window_count - 1, 1)
    starts = [(stride * i).cast("int") + 1 for i in range(window_count)]
    return array_distinct(
        array(*[substring(data, start, WINDOW_BYTES) for start in starts])
    )
