"""A corpus that is tokenised and dictionary-encoded once, for models that make several passes over it.

Documents are stored in chunks. Each chunk has a dictionary of its distinct words and stores tokens as indices into it.
Word lookups therefore shuffle one row per word per chunk instead of one per occurrence. This is about a tenth of the
rows and avoids skew: the most frequent word produces no more rows than a moderately rare one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallymill.llm.batches import SLICE_BYTES, release_memory, iter_slices, split_words
from tallymill.llm.documents import document_id, document_text
from tallymill.plans.lineage import checkpoint
from tallymill.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_BYTES = 16 << 20

# End-of-document token, with code 0 in every chunk. Words are never empty, so it cannot collide with one.
END_TOKEN = ""

_ROW_IDS_PER_PARTITION = 1 << 33


@dataclass(frozen=True)
class Chunk:
    doc_ids: pa.Array
    training: np.ndarray
    words: pa.Array
    codes: np.ndarray

    @cached_property
    def bounds(self) -> np.ndarray:
        """Offsets of the document boundaries in ``codes``."""
        return np.append(0, np.flatnonzero(self.codes == 0) + 1)

    @cached_property
    def training_codes(self) -> np.ndarray:
        return self.codes[np.repeat(self.training, np.diff(self.bounds))]

    def to_bytes(self) -> bytes:
        columns = [
            self.doc_ids,
            pa.array(self.training),
            self.words,
            pa.array(self.codes),
        ]
        batch = pa.record_batch(
            [pa.ListArray.from_arrays([0, len(column)], column) for column in columns],
            ["doc_ids", "training", "words", "codes"],
        )
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        return sink.getvalue().to_pybytes()

    @classmethod
    def from_bytes(cls, payload: pa.BinaryScalar) -> Chunk:
        reader = pa.ipc.open_stream(
            payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
        )
        doc_ids, training, words, codes = (
            column.values for column in reader.read_next_batch().columns
        )
        return cls(
            doc_ids, training.to_numpy(zero_copy_only=False), words, codes.to_numpy()
        )


class EncodedCorpus:
    """The lowercased, encoded tokens of ``docs``. ``training`` selects the training documents (all by default)."""

    def __init__(
        self,
        docs: DataFrame,
        training: Column | None = None,
        chunk_bytes: int = CHUNK_BYTES,
    ):
        is_training = lit(True if training is None else training).eqNullSafe(True)
        texts = docs.select(
            document_id(), is_training.alias("training"), document_text()
        )
        encoded = texts.mapInArrow(
            partial(_encode_chunks, chunk_bytes), "packed binary"
        )
        id_columns = {
            "part": spark_partition_id(),
            "row": monotonically_increasing_id(),
        }
        checkpointed = checkpoint(encoded.withColumns(id_columns))
        self._parts = max(checkpointed.rdd.getNumPartitions(), 1)
        # The chunk id modulo the partition count is its source partition, so repartitioning keeps the input's balance.
        chunk_id = col("row") % _ROW_IDS_PER_PARTITION * self._parts + col("part")
        self.chunks = checkpointed.select(chunk_id.cast("int").alias("chunk"), "packed")

    def map(self, func: Callable[[int, Chunk], dict], schema: str) -> DataFrame:
        """Call ``func(chunk_id, chunk)`` on each chunk and return the resulting columns as a DataFrame."""

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk_id, payload in zip(
                    batch["chunk"].to_pylist(), batch["packed"]
                ):
                    yield pa.record_batch(func(chunk_id, Chunk.from_bytes(payload)))
                    release_memory()

        return self.chunks.mapInArrow(process_batches, schema)

    def map_with(
        self,
        vocabulary: DataFrame,
        func: Callable[[Chunk, pa.Table], dict],
        schema: str,
    ) -> DataFrame:
        """Like ``map``, but pass each chunk with its matching ``vocabulary`` rows, where ``code`` replaces ``word``."""
        chunk_words = self.map(
            _list_chunk_vocabulary, "chunk int, code int, word string"
        )
        entries = chunk_words.join(vocabulary, "word").drop("word")

        def process_chunk(chunk: pa.Table, chunk_entries: pa.Table) -> pa.Table:
            return pa.table(func(Chunk.from_bytes(chunk["packed"][0]), chunk_entries))

        grouped_chunks, grouped_entries = (
            df.repartitionById(self._parts, "chunk").groupBy("chunk")
            for df in (self.chunks, entries)
        )
        return grouped_chunks.cogroup(grouped_entries).applyInArrow(
            process_chunk, schema
        )


def _encode_chunks(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch(batches, chunk_bytes):
        yield pa.record_batch({"packed": [_to_chunk(batch).to_bytes()]})
        release_memory()


def _rebatch(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``target_bytes``, regardless of the session's batch size limits."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in iter_slices(batch["text"], min(target_bytes, SLICE_BYTES)):
            buffer.append(batch[row_slice])
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= target_bytes:
                full_batch = pa.concat_batches(buffer)
                buffer = []
                buffered_bytes = 0
                yield full_batch
    if buffer:
        yield pa.concat_batches(buffer)


def _to_chunk(batch: pa.RecordBatch) -> Chunk:
    words, offsets = split_words(pc.ascii_lower(batch["text"]))
    words = words.dictionary_encode()
    return Chunk(
        batch["doc_id"],
        batch["training"].to_numpy(zero_copy_only=False),
        pa.concat_arrays(
            [pa.array([END_TOKEN], words.dictionary.type), words.dictionary]
        ),
        np.insert(words.indices.to_numpy() + 1, offsets[1:], 0),
    )


def _list_chunk_vocabulary(number: int, chunk: Chunk) -> dict:
    size = len(chunk.words)
    return {
        "chunk": np.full(size, number, np.int32),
        "code": np.arange(size, dtype=np.int32),
        "word": chunk.words,
    }
