"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallymill.llm.batches import SLICE_BYTES, get_byte_buffer, iter_slices, split_words
from tallymill.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

ID_TYPE = np.dtype("<u4")

# Memory limit for each worker's cache of words and their token ids.
WORD_CACHE_BYTES = 20 << 20
WORDS_PER_CALL = 128

# A delimiter that encodes to a single token and rarely occurs in text.
_SEPARATOR = "\x01"

# A tokenizer is treated as whitespace-insensitive if encoding this text whole and word by word gives the same ids.
_PROBE_TEXT = " Two  words,\tthen 12 more.\r\n\nIt's\x0bA\x0cnaïve 例 test "


class TextEncoder:
    """A broadcast tokenizer for use in Spark tasks. The file is read on the driver, so executors need no copy.

    If the tokenizer ignores whitespace, each distinct word is encoded only once, which is several times faster.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._by_word = _encode(tokenizer, [_PROBE_TEXT]) == [
            b"".join(_encode(tokenizer, _PROBE_TEXT.split()))
        ]
        # Workers reuse their copy of a broadcast variable, so entries added to the cache persist across tasks.
        cache = {"words": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
        self._shared = spark.sparkContext.broadcast((tokenizer, cache))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, without special tokens, and the offsets that delimit each text."""
        tokenizer, cache = self._shared.value
        if self._by_word:
            words, word_offsets = split_words(texts)
            dict_encoded = words.dictionary_encode()
            ids_per_word = _encode_words(
                tokenizer, dict_encoded.dictionary.cast(pa.string()), cache
            )
            data, offsets = get_byte_buffer(ids_per_word.take(dict_encoded.indices))
            offsets = offsets[word_offsets]
        else:
            ids_per_text = [
                ids
                for part in iter_slices(texts, SLICE_BYTES)
                for ids in _encode(tokenizer, texts[part].to_pylist())
            ]
            data, offsets = get_byte_buffer(pa.array(ids_per_text, pa.large_binary()))
        return (
            data.view(np.uint32).astype(ID_TYPE, copy=False),
            offsets // ID_TYPE.itemsize,
        )


def _encode_words(
    tokenizer: Tokenizer, words: pa.Array, cache: dict[str, pa.Array]
) -> pa.Array:
    """Return the token ids for each of the distinct ``words``, encoding only cache misses."""
    # Look up the cached words in the input so that the hash table is built on the smaller array.
    matches = pc.index_in(cache["words"], words).fill_null(-1).to_numpy()
    indices = np.full(len(words), -1)
    indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    uncached = words.filter(indices < 0)
    indices[indices < 0] = len(matches) + np.arange(len(uncached))
    batches = np.split(
        uncached.to_numpy(zero_copy_only=False),
        range(WORDS_PER_CALL, len(uncached), WORDS_PER_CALL),
    )
    encoded = pa.array(
        [
            ids
            for batch in batches
            for ids in _encode_concatenated(tokenizer, batch.tolist())
        ],
        pa.binary(),
    )
    ids = pa.concat_arrays([cache["ids"], encoded])
    if ids.nbytes + cache["words"].nbytes + uncached.nbytes <= WORD_CACHE_BYTES:
        cache.update(words=pa.concat_arrays([cache["words"], uncached]), ids=ids)
    return ids.take(indices)


def _encode_concatenated(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
    """Encode words as one delimited string to avoid per-text overhead, or separately if the separator is ambiguous."""
    data, separator = _encode(tokenizer, [f" {_SEPARATOR} ".join(words), _SEPARATOR])
    if len(separator) == ID_TYPE.itemsize:
        sep_offsets = np.flatnonzero(
            np.frombuffer(data, np.uint32) == np.frombuffer(separator, np.uint32)
        ) * len(separator)
        if len(sep_offsets) == len(words) - 1:
            starts = [0, *(sep_offsets + len(separator)).tolist()]
            stops = [*sep_offsets.tolist(), len(data)]
            return [data[start:stop] for start, stop in zip(starts, stops)]
    return _encode(tokenizer, words)


def _encode(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    return [
        array("I", encoding.ids).tobytes()
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
