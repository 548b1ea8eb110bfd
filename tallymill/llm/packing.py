"""Pack documents into fixed-capacity training sequences with balanced compute cost.

With attention masked at document boundaries, the cost of a segment is linear in its length for the dense layers and
quadratic for attention. Sequences with equal token counts can thus differ in run time, and stragglers delay the step.
"""

import heapq
import math
import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    lit,
    octet_length,
    pmod,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.llm.batches import release_memory
from tallymill.llm.documents import document_id, with_duplicate_index, document_text
from tallymill.llm.tokens import ID_TYPE, TextEncoder
from tallymill.operators.joins import LookupTable
from tallymill.plans.parallelism import shuffle_partitions
from tallymill.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

POOL_BYTES = 4 << 20
SEQUENCE_IDS_PER_POOL = 1 << 32
SEQUENCE_SCHEMA = (
    "sequence_id bigint, ids binary, cost double, "
    "pieces array<struct<doc_id bigint, start bigint, length bigint, doc_tokens bigint, offset bigint>>"
)


@dataclass(frozen=True)
class CostModel:
    """Estimates the compute cost of a segment from its token count.

    The defaults suit a transformer with hidden size 2,048, where causal attention costs as much as the rest of the
    model at 12 * 2,048 tokens.
    """

    linear: float = 1.0
    quadratic: float = 1 / (12 * 2048)

    def __call__(self, token_count: int) -> float:
        return token_count * (self.linear + self.quadratic * token_count)


class Segment(NamedTuple):
    document: int
    start: int
    length: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    cost: CostModel = CostModel(),
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Pack each document's token ids, followed by ``end_id``, exactly once into sequences of up to ``capacity`` tokens.

    Returns a unique ``sequence_id``, the token ``ids`` (unpadded, little-endian uint32), the estimated ``cost`` and
    ``pieces``, which records each segment's document, token range and offset in the sequence.

    Documents are hash-partitioned into pools of about ``pool_bytes`` of text, which are tokenised and packed
    independently. This mixes the sources, balances cost across pools, and makes the result independent of input
    partitioning. Each pool has less than one sequence of unused capacity.

    A null or empty text is encoded as just ``end_id``. Long texts are split into multiple segments. Duplicate rows and
    null ids are packed like any other row. Ties in length go to the smaller id. Empty input returns no rows. Other
    columns are ignored, regardless of their names.
    """
    schema = StructType.fromDDL(SEQUENCE_SCHEMA)
    encoder = TextEncoder(docs.sparkSession, tokenizer_file)
    pack = partial(_pack_pool, encoder, end_id, capacity, cost, to_arrow_schema(schema))
    return (
        assign_pools(docs, pool_bytes)
        .groupBy("pool")
        .applyInArrow(lambda rows: pack(rows), schema)
    )


def assign_pools(docs: DataFrame, pool_bytes: int) -> DataFrame:
    """Return ``doc_id``, ``text`` and a hash-based ``pool``. Duplicate rows that would overflow a pool are salted."""
    texts = docs.select(document_id(), document_text())
    row_hash = xxhash64("doc_id", "text")
    # Add a fixed per-row overhead so that pools of empty texts are also bounded.
    sizes = texts.groupBy(row_hash.alias("hash")).agg(
        F.sum(octet_length("text") + 64).alias("size")
    )
    total_bytes, max_bytes = sizes.agg(F.sum("size"), F.max("size")).fillna(0).first()
    hashed = texts.select(row_hash.alias("hash"), "*")
    if max_bytes > pool_bytes:
        skewed_hashes = LookupTable(sizes.where(col("size") > pool_bytes), ["hash"])
        duplicates = with_duplicate_index(
            skewed_hashes.join_to(hashed, "left_semi"), "hash"
        )
        salted = duplicates.withColumn("hash", xxhash64("hash", "number")).select(
            hashed.columns
        )
        hashed = skewed_hashes.join_to(hashed, "left_anti").union(salted)
    pool_count = max(math.ceil(total_bytes / pool_bytes), 1)
    pooled = hashed.select(
        "doc_id", "text", pmod("hash", lit(pool_count)).cast("int").alias("pool")
    )
    return pooled.repartitionById(
        min(pool_count, shuffle_partitions(docs.sparkSession)), "pool"
    )


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Return one row per segment, with its ``sequence_id``, ``sequence_cost`` and slice of the token ``ids``."""
    segments = sequences.select(
        "sequence_id", col("cost").alias("sequence_cost"), "ids", inline("pieces")
    )
    start, length = (
        (col(name) * ID_TYPE.itemsize).cast("int") for name in ("offset", "length")
    )
    return segments.withColumn("ids", substring("ids", start + 1, length))


def pack_balanced(
    lengths: Sequence[int], capacity: int, cost: CostModel
) -> list[list[Segment]]:
    """Pack documents of the given lengths into the minimum number of sequences.

    The longest pending document is assigned to the lowest-cost sequence it fits in. If it fits in none, it is split:
    its prefix fills the sequence with the most free space, and the remainder is requeued.
    """
    sequences: list[list[Segment]] = [
        [] for _ in range(math.ceil(sum(lengths) / capacity))
    ]
    pending = sorted(
        (-length, doc_index, 0) for doc_index, length in enumerate(lengths)
    )
    # Lengths are non-increasing, so a sequence that fits one document fits any later one until it is appended to.
    space_heap = [(-capacity, 0.0, seq_index) for seq_index in range(len(sequences))]
    cost_heap = []
    while pending:
        neg_length, doc_index, start = heapq.heappop(pending)
        length = -neg_length
        while space_heap and (-space_heap[0][0] >= length or not cost_heap):
            neg_free_space, seq_cost, seq_index = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (seq_cost, seq_index, -neg_free_space))
        seq_cost, seq_index, free_space = heapq.heappop(cost_heap)
        segment_length = min(length, free_space)
        sequences[seq_index].append(Segment(doc_index, start, segment_length))
        if segment_length < free_space:
            heapq.heappush(
                space_heap,
                (
                    segment_length - free_space,
                    seq_cost + cost(segment_length),
                    seq_index,
                ),
            )
        if segment_length < length:
            heapq.heappush(
                pending, (segment_length - length, doc_index, start + segment_length)
            )
    return sequences


def _pack_pool(
    encoder: TextEncoder,
    end_id: int,
    capacity: int,
    cost: CostModel,
    schema: pa.Schema,
    rows: pa.Table,
) -> pa.Table:
    # A task has one core; the tokenizer would otherwise start a thread for every core of the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    token_ids, doc_offsets = encoder.encode(rows["text"].combine_chunks())
    token_ids = np.insert(token_ids, doc_offsets[1:], end_id)
    doc_offsets = doc_offsets + np.arange(len(doc_offsets))
    doc_ids = rows["doc_id"].to_pylist()
    doc_starts = doc_offsets.tolist()
    lengths = np.diff(doc_offsets).tolist()
    first_sequence_id = rows["pool"][0].as_py() * SEQUENCE_IDS_PER_POOL
    sequences = []
    for sequence_id, segments in enumerate(
        pack_balanced(lengths, capacity, cost), first_sequence_id
    ):
        chunks, segment_rows, offset = [], [], 0
        for doc_index, start, length in segments:
            chunks.append(token_ids[doc_starts[doc_index] + start :][:length])
            segment_rows.append(
                (doc_ids[doc_index], start, length, lengths[doc_index], offset)
            )
            offset += length
        seq_cost = sum(cost(segment.length) for segment in segments)
        sequences.append(
            {
                "sequence_id": sequence_id,
                "ids": b"".join(chunks),
                "cost": seq_cost,
                "pieces": segment_rows,
            }
        )
    release_memory()
    return pa.Table.from_pylist(sequences, schema)
