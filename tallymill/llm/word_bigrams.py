"""Bigram counts over word ids, partitioned by word and checkpointed for iterative clustering.

Each bigram is packed into one key: the word id, a bit for the neighbour's side (before or after), and the neighbour id.
Counts are aggregated before they are partitioned by word, so a frequent word's block receives each key only once.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.llm.coded_corpus import Chunk, EncodedCorpus
from tallymill.llm.exchange import END_CLASS, RARE_CLASS
from tallymill.plans.lineage import checkpoint, releasing_shuffles
from tallymill.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_TOKENS, PIECE_WORDS = 1 << 20, 4096
BEFORE, AFTER = 0, 1

_WORD_SHIFT, _SIDE_SHIFT = 33, 32
_PACKED_SCHEMA = "block int, packed binary"


def store_bigrams(
    corpus: EncodedCorpus, vocab_df: DataFrame, num_tokens: int
) -> DataFrame:
    """Checkpoint bigram counts for all ``num_tokens`` training tokens, keeping each word's neighbours in one chunk.

    ``vocab_df`` has ``word`` and ``number``. The end token and out-of-vocabulary words use their fixed classes as ids.
    """
    blocks = num_tokens // BLOCK_TOKENS + 1

    def apply_per_block(
        df: DataFrame, func: Callable[[np.ndarray, np.ndarray], dict]
    ) -> DataFrame:
        def process_block(table: pa.Table) -> pa.Table:
            return pa.table(func(*_sum_packed(table["packed"])))

        return (
            df.repartitionById(blocks, "block")
            .groupBy("block")
            .applyInArrow(process_block, _PACKED_SCHEMA)
        )

    partial_counts_df = corpus.map_with(
        vocab_df.select("word", "number"), partial(_count_pairs, blocks), _PACKED_SCHEMA
    )
    with releasing_shuffles(partial_counts_df):
        checkpointed_df = checkpoint(partial_counts_df)
    with releasing_shuffles(
        apply_per_block(
            apply_per_block(checkpointed_df, partial(_partition_by_both_words, blocks)),
            _split_into_chunks,
        )
    ) as chunks_df:
        return checkpoint(chunks_df).coalesce(
            chunks_df.sparkSession.sparkContext.defaultParallelism
        )


def read_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the word ids (ascending), sides, neighbour ids and counts of each stored chunk."""
    for batch in batches:
        for keys, counts in map(_unpack, batch["packed"]):
            yield *_split_keys(keys), counts


def _count_pairs(blocks: int, chunk: Chunk, known: pa.Table) -> dict:
    word_ids = np.full(len(chunk.words), RARE_CLASS, np.uint32)
    word_ids[0], word_ids[known["code"].to_numpy()] = (
        END_CLASS,
        known["number"].to_numpy(),
    )
    tokens = word_ids[chunk.training_codes]
    # A chunk ends with the end token, so rolling it to the front gives the first document the usual left context.
    keys, counts = np.unique(
        _keys(tokens, BEFORE, np.roll(tokens, 1)), return_counts=True
    )
    return _pack_by_partition(
        keys, counts, ((keys >> _WORD_SHIFT) + keys.astype(np.uint32)) % blocks
    )


def _partition_by_both_words(blocks: int, keys: np.ndarray, counts: np.ndarray) -> dict:
    words, _, neighbours = _split_keys(keys)
    all_keys = np.concatenate([keys, _keys(neighbours, AFTER, words)])
    order = all_keys.argsort()
    all_keys = all_keys[order]
    return _pack_by_partition(
        all_keys, np.tile(counts, 2)[order], (all_keys >> _WORD_SHIFT) % blocks
    )


def _split_into_chunks(keys: np.ndarray, counts: np.ndarray) -> dict:
    words = keys >> _WORD_SHIFT
    return _pack_by_partition(
        keys, counts, np.cumsum(np.diff(words, prepend=words[:1]) != 0) // PIECE_WORDS
    )


def _keys(words: np.ndarray, side: int, neighbours: np.ndarray) -> np.ndarray:
    return (
        words.astype(np.uint64) << _WORD_SHIFT
        | side << _SIDE_SHIFT
        | neighbours.astype(np.uint32)
    )


def _split_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        (keys >> _WORD_SHIFT).view(np.int64),
        (keys >> _SIDE_SHIFT & 1).view(np.int64),
        keys.astype(np.uint32),
    )


def _pack_by_partition(
    keys: np.ndarray, counts: np.ndarray, partition_ids: np.ndarray
) -> dict:
    """Pack the keys and counts into one row per partition, preserving input order."""
    partition_ids = partition_ids.astype(
        np.min_scalar_type(partition_ids.max(initial=0))
    )
    unique_ids, sizes = np.unique(partition_ids, return_counts=True)
    indices_by_partition = np.split(
        partition_ids.argsort(kind="stable"), np.cumsum(sizes)
    )[:-1]
    packed = pa.array(
        [_pack(keys[indices], counts[indices]) for indices in indices_by_partition],
        pa.binary(),
    )
    return {"block": unique_ids.astype(np.int32), "packed": packed}


def _sum_packed(rows: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*map(_unpack, rows)))
    order = keys.argsort(kind="stable")
    starts = np.append(0, np.flatnonzero(np.diff(keys[order])) + 1)
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def _pack(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Compress sorted keys and counts. Delta-encoding the keys and byte-shuffling both produces long runs of zeros."""
    values = np.stack([np.diff(keys, prepend=np.uint64(0)), counts.view(np.uint64)])
    planes = values.view(np.uint8).reshape(2, -1, 8).transpose(0, 2, 1).tobytes()
    return len(planes).to_bytes(8) + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: pa.BinaryScalar) -> tuple[np.ndarray, np.ndarray]:
    data = packed.as_buffer()
    planes = np.frombuffer(
        pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd"), np.uint8
    ).reshape(2, 8, -1)
    values = np.zeros((2, planes.shape[2], 8), np.uint8)
    for column, byte_index in zip(*np.nonzero(planes.max(axis=2))):
        values[column, :, byte_index] = planes[column, byte_index]
    deltas, counts = values.view(np.uint64)[:, :, 0]
    return np.cumsum(deltas), counts.view(np.int64)
