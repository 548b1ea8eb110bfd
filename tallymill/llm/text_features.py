"""Text style features that are independent of language and topic. Each ranges from 0 to 1."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tallymill.llm.batches import (
    lengths_to_offsets,
    byte_lengths,
    get_byte_buffer,
    group_sums,
    offsets_to_group_ids,
    split_words,
    make_text_udf,
)
from tallymill.plans.arrays import as_lists
from tallymill.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Each character class yields one feature: its fraction of the text's bytes.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#$%&*<=>[\\]^_`{|}~",
    "\n",
)

SHORT_WORD_BYTES, LONG_WORD_BYTES = 3, 24
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def style_features(text: Column) -> Column:
    """Return the style features of a non-null text as an array of floats."""
    return make_text_udf(
        lambda texts: as_lists(compute_style_features(texts)), "array<float>"
    )(text)


def compute_style_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text."""
    return np.column_stack(
        [_character_ratios(texts), _word_ratios(texts), _duplicate_line_ratio(texts)]
    ).astype(np.float32)


def _character_ratios(texts: pa.Array) -> np.ndarray:
    data, offsets = get_byte_buffer(texts)
    byte_counts = np.stack(
        [
            np.bincount(data[start:stop], minlength=256)
            for start, stop in zip(offsets, offsets[1:])
        ]
    )
    class_counts = np.column_stack(
        [
            byte_counts[:, list(chars.encode())].sum(axis=1)
            for chars in CHARACTER_CLASSES
        ]
    )
    return class_counts / np.maximum(np.diff(offsets), 1)[:, None]


def _word_ratios(texts: pa.Array) -> np.ndarray:
    """Return ratios of short, long, non-alphabetic, uppercase and immediately repeated words, and duplicate trigrams."""
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    codes = encoded.indices.to_numpy()
    text_ids = offsets_to_group_ids(offsets)
    trimmed = pc.ascii_trim(encoded.dictionary, ".,;:\"'()")
    masks = [
        byte_lengths(trimmed) <= SHORT_WORD_BYTES,
        byte_lengths(trimmed) >= LONG_WORD_BYTES,
        ~pc.utf8_is_alpha(trimmed).to_numpy(zero_copy_only=False),
        pc.utf8_is_upper(trimmed).to_numpy(zero_copy_only=False),
    ]
    counts = [group_sums(mask[codes], offsets) for mask in masks]
    repeats_previous = (codes[1:] == codes[:-1]) & (text_ids[1:] == text_ids[:-1])
    counts.append(np.bincount(text_ids[1:][repeats_previous], minlength=len(texts)))
    codes_u64 = codes.astype(np.uint64)
    in_same_text = text_ids[2:] == text_ids[:-2]
    trigram_hashes = (
        (codes_u64[:-2] * _HASH_MULTIPLIER + codes_u64[1:-1]) * _HASH_MULTIPLIER
        + codes_u64[2:]
    ) * _HASH_MULTIPLIER
    counts.append(
        _count_duplicates(
            trigram_hashes[in_same_text], text_ids[2:][in_same_text], len(texts)
        )
    )
    return np.column_stack(counts) / np.maximum(np.diff(offsets), 1)[:, None]


def _duplicate_line_ratio(texts: pa.Array) -> np.ndarray:
    """Return the fraction of each text's lines that duplicate an earlier non-empty line."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    line_counts = pc.list_value_length(lines_per_text).to_numpy()
    non_empty = byte_lengths(lines) > 0
    hashes = (
        lines.dictionary_encode().indices.to_numpy().astype(np.uint64)
        * _HASH_MULTIPLIER
    )
    return (
        _count_duplicates(
            hashes[non_empty],
            offsets_to_group_ids(lengths_to_offsets(line_counts))[non_empty],
            len(texts),
        )
        / line_counts
    )


def _count_duplicates(
    hashes: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Count the duplicate hashes within each group, excluding first occurrences."""
    keys = hashes + group_ids.astype(np.uint64)
    order = np.argsort(keys)
    return np.bincount(
        group_ids[order[1:][np.diff(keys[order]) == 0]], minlength=num_groups
    )
