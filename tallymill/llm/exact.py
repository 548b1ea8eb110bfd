"""Exact deduplication by deterministic naming (Karp, Miller and Rosenberg, 1972).

Each text is split into fixed-size blocks, and identical blocks are assigned the same integer id (``name``). Adjacent
ids are then paired and the pairs assigned new ids, until a single id represents the text. Equality never relies on a
hash, so different texts are never merged, and no shuffled row is larger than a block, regardless of text length.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    flatten,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    replace,
    sequence,
    sha2,
    shiftright,
    size,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tallymill.functions.generators import eval_once
from tallymill.functions.text import ASCII_WHITESPACE
from tallymill.llm.documents import (
    document_key,
    extract_document_id,
    filter_kept_documents,
    document_text,
)
from tallymill.llm.naming import with_value_ranks
from tallymill.operators.joins import LookupTable
from tallymill.plans.lineage import checkpoint, checkpoint_with_metrics

BLOCK_BYTES = 2048


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    Each group keeps the row with the most code points, breaking ties by smallest id. Returns ``doc_key``, ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (the hash of the text without whitespace, for use across
    runs) for every row.

    Null, empty and whitespace-only texts form one group. Long texts are not truncated. Duplicate rows are all counted
    and each produce an output row, of which at most one is kept. Null ids sort last when breaking ties. Empty input
    returns no rows. Other columns are ignored, regardless of name.
    """
    texts = docs.select(document_key(), document_text())
    normalized = texts.select(
        "doc_key",
        length("text").alias("chars"),
        eval_once(_remove_whitespace(col("text"))).alias("data"),
    )
    doc_metadata, metrics = checkpoint_with_metrics(
        normalized.select(
            "doc_key",
            "chars",
            length("data").alias("size"),
            sha2("data", 256).alias("text_sha256"),
            monotonically_increasing_id().alias("row_no"),
        ),
        longest=F.max("size"),
    )
    content_ids = assign_content_ids(
        normalized.select("doc_key", "data"), metrics["longest"] or 0, block_bytes
    )
    with_content_ids = checkpoint(doc_metadata.join(content_ids, "doc_key"))
    sort_key = struct((-col("chars")).alias("brevity"), "doc_key", "row_no")
    groups = with_content_ids.groupBy("level", "name").agg(
        F.min(sort_key).alias("best"), count("*").alias("group_size")
    )
    duplicate_groups = LookupTable(
        groups.filter(col("group_size") > 1), ["level", "name"], load="group_size"
    )
    canonical = coalesce("best", sort_key)
    return duplicate_groups.join_to(with_content_ids, "left").select(
        "doc_key",
        extract_document_id(col("doc_key")).alias("doc_id"),
        extract_document_id(canonical["doc_key"]).alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (canonical["row_no"] == col("row_no")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Keep only the canonical row of each ``find_exact_duplicates`` group, preserving all columns."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, block_bytes))


def assign_content_ids(texts: DataFrame, max_bytes: int, block_bytes: int) -> DataFrame:
    """Assign each ``doc_key`` a content id made up of ``level`` and ``name``.

    Two keys share an id if and only if their ``data`` is equal. ``data`` must be no longer than ``max_bytes``.
    """
    segments = _blocks(texts, block_bytes)
    ids_by_level = []
    # Duplicate rows, including identical texts with null ids, share a key. Salt with the source partition id to spread
    # them across range partitions.
    tiebreaker = xxhash64("doc_key", "place", spark_partition_id())
    for level in range(
        (max(math.ceil(max_bytes / block_bytes), 1) - 1).bit_length() + 1
    ):
        ranked = with_value_ranks(segments.withColumn("tie", tiebreaker), "tie")
        ids_by_level.append(
            ranked.filter(col("last") == 0).select(
                "doc_key", lit(level).alias("level"), "name"
            )
        )
        segments = _concat_adjacent_pairs(ranked.filter(col("last") > 0))
    return reduce(DataFrame.union, ids_by_level).distinct()


def _blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Explode each text into blocks (``value``), with the block's index (``place``) and the final index (``last``).

    Every text produces at least one block, even if it is empty.
    """

    def split_into_blocks(data: Column) -> Column:
        starts = sequence(lit(1), greatest(length(data), lit(1)), lit(block_bytes))
        return transform(starts, lambda start: substring(data, start, block_bytes))

    # Spark would copy the full text once per block if the split referenced it as a column instead of a lambda
    # variable, or if anything downstream of the generator needed it.
    blocks = texts.select(
        "doc_key",
        eval_once(flatten(transform(array("data"), split_into_blocks))).alias("blocks"),
    )
    with_last_index = blocks.withColumn("last", size("blocks") - 1)
    return with_last_index.select(
        "doc_key", "last", posexplode("blocks").alias("place", "value")
    )


def _concat_adjacent_pairs(ranked: DataFrame) -> DataFrame:
    """Concatenate each even-indexed ``name`` with the next one, if any, into a single ``value``."""
    parent_indices = [
        shiftright(column, 1).alias(column) for column in ("last", "place")
    ]
    child_ids = [
        F.max(when(col("place") % 2 == parity, col("name"))).cast("string")
        for parity in (0, 1)
    ]
    return ranked.groupBy("doc_key", *parent_indices).agg(
        concat_ws(",", *child_ids).cast("binary").alias("value")
    )


def _remove_whitespace(text: Column) -> Column:
    # Six literal replacements operate directly on bytes and are several times faster than a single regex.
    return reduce(
        lambda acc, char: replace(acc, lit(char)), ASCII_WHITESPACE, text
    ).cast("binary")
