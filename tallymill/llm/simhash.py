"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) of word shingles."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull

from tallymill.llm.batches import (
    lengths_to_offsets,
    get_byte_buffer,
    offsets_to_group_ids,
    split_words,
    make_text_udf,
)
from tallymill.llm.components import find_connected_components
from tallymill.llm.documents import (
    document_key,
    extract_document_id,
    filter_kept_documents,
    document_text,
)
from tallymill.llm.hamming import BITS, find_hamming_edges
from tallymill.operators.joins import LookupTable
from tallymill.plans.lineage import checkpoint, checkpoint_with_metrics
from tallymill.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

SHINGLE_WORDS, MAX_DISTANCE = 4, 4
HASH_SEED = 42
SHINGLES_PER_STEP = 1 << 15


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a non-null text. Each bit is a strict majority vote of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than ``shingle_words`` forms a
    single shingle, and a text with no words has fingerprint 0.
    """
    return make_text_udf(partial(_fingerprints, shingle_words), "bigint")(text)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns ``doc_key``, ``doc_id``, ``fingerprint``, ``component_id`` (the component's smallest id) and ``kept`` (true
    for that document) for every row. Fingerprints are deduplicated before the search.

    Null and empty texts have fingerprint 0 and are linked like any other. Long texts are not truncated. Duplicate rows
    produce identical output rows. Null ids sort last, so ``component_id`` is null only if all ids in the component are
    null. Empty input returns no rows. Other columns are ignored, regardless of name.
    """
    fingerprints_df = checkpoint(
        docs.select(
            document_key(), simhash(document_text(), shingle_words).alias("fingerprint")
        )
    )
    distinct_df, metrics = checkpoint_with_metrics(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("doc_key").alias("first"), count("*").alias("copies")
        ),
        count=count("*"),
    )
    roots_df = find_connected_components(
        find_hamming_edges(distinct_df, metrics["count"], max_distance)
    )
    membership_df = roots_df.union(roots_df.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    duplicates_df = checkpoint(
        distinct_df.join(membership_df, "fingerprint", "left")
        .filter(isnotnull("root") | (col("copies") > 1))
        .withColumn("root", coalesce("root", "fingerprint"))
    )
    components_df = duplicates_df.groupBy("root").agg(
        F.min("first").alias("leader"), count("*").alias("members")
    )
    canonical_df = LookupTable(components_df, ["root"], load="members").join_to(
        duplicates_df
    )
    canonical_lookup = LookupTable(
        canonical_df.select("fingerprint", "leader", "copies"),
        ["fingerprint"],
        load="copies",
    )
    key = col("doc_key")
    canonical_key = coalesce("leader", "doc_key")
    return canonical_lookup.join_to(fingerprints_df, "left").select(
        key,
        extract_document_id(key).alias("doc_id"),
        "fingerprint",
        extract_document_id(canonical_key).alias("component_id"),
        (key == canonical_key).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicates`` component, preserving all columns."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def _fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words, word_offsets = split_words(pc.ascii_lower(texts))
    # Append one space to each word so that every shingle is a contiguous slice of the buffer.
    buffer, byte_offsets = get_byte_buffer(
        pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    )
    data = buffer.tobytes()
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    shingle_offsets = lengths_to_offsets(shingle_counts)
    all_text_ids = offsets_to_group_ids(shingle_offsets)
    digest = xxhash.xxh64_intdigest
    bit_counts = np.zeros((len(texts), BITS))
    for batch_start in range(0, shingle_offsets[-1], SHINGLES_PER_STEP):
        text_ids = all_text_ids[batch_start : batch_start + SHINGLES_PER_STEP]
        start_word = (
            word_offsets[text_ids]
            + np.arange(batch_start, batch_start + len(text_ids))
            - shingle_offsets[text_ids]
        )
        stop_word = np.minimum(start_word + shingle_words, word_offsets[text_ids + 1])
        spans = zip(
            byte_offsets[start_word].tolist(), (byte_offsets[stop_word] - 1).tolist()
        )
        hashes = np.array(
            [digest(data[start:stop], HASH_SEED) for start, stop in spans], "<u8"
        )
        bit_counts[text_ids[0] : text_ids[-1] + 1] += _count_bits(
            hashes, text_ids - text_ids[0]
        )
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _count_bits(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Count the hashes with each bit set, per group. Counting byte values first takes 8 passes instead of 64."""
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
    bin_offsets = group_ids * 256
    num_bins = (group_ids[-1] + 1) * 256
    histograms = (
        np.bincount(bin_offsets + byte, minlength=num_bins)
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    return np.hstack(
        [histogram.reshape(-1, 256) @ byte_to_bits for histogram in histograms]
    )
