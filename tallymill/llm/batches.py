"""Helpers for vectorised text processing within a task, in slices of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tallymill.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

SLICE_BYTES = 1 << 20


def make_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from ``batch_fn``, which maps about a megabyte of non-null texts to one value each."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [
                batch_fn(texts[text_slice])
                for text_slice in iter_slices(texts, SLICE_BYTES)
            ]
        )
        release_memory()
        return values

    return arrow_udf(apply_in_slices, return_type)


def release_memory() -> None:
    """Return unused memory to the OS. Arrow and NumPy both retain it, and workers are reused in later stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_bytes``. A text that exceeds the limit gets its own slice."""
    offsets = lengths_to_offsets(byte_lengths(texts))
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy()


def get_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of all texts, and each text's offsets into it."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace, returning a flat array of non-empty words and each text's offsets into it."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    is_non_empty = byte_lengths(words) > 0
    if is_non_empty.all():
        return words, offsets
    return words.filter(is_non_empty), offsets - np.searchsorted(
        np.flatnonzero(~is_non_empty), offsets
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each group of consecutive values or rows. Empty groups sum to 0."""
    non_empty_groups = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]),
        np.float64 if values.dtype.kind == "f" else np.int64,
    )
    sums[non_empty_groups] = np.add.reduceat(
        values, offsets[non_empty_groups], dtype=sums.dtype
    )
    return sums


def mark_run_starts(values: pa.Array, previous: pa.Scalar | None) -> np.ndarray:
    """Flag each value that differs from its predecessor. ``previous`` is the last value of the preceding batch."""
    changes = pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
    return np.concatenate(
        [[previous is None or not values[0].equals(previous)], changes]
    )
