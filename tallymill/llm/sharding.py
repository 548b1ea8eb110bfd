"""Sharding by extendible hashing (Fagin et al., 1979).

Each bucket holds the documents that share a hash prefix. Only buckets over the byte limit are split on the next bit,
so as a corpus grows, a document either stays in its shard or moves to one whose name extends the old name.

The directory is indexed by hash prefix, so a shallow bucket has multiple entries. The few buckets that exceed the
directory depth (those around very large documents) get an extra level, which avoids doubling the whole directory.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    lpad,
    min_by,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tallymill.llm.documents import with_duplicate_index
from tallymill.operators.joins import LookupTable
from tallymill.plans.lineage import checkpoint, checkpoint_with_metrics
from tallymill.plans.parallelism import shuffle_partitions

HASH_BITS = 63

# The first level uses SPARE_BITS more bits than evenly filled buckets would need. Each later level adds LEVEL_BITS.
SPARE_BITS, LEVEL_BITS = 2, 12


def document_bytes() -> Column:
    """Return the size a row contributes to its shard: the UTF-8 byte length of its text."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint")


def assign_shards(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Add a ``shard`` column to ``docs``: the letter b followed by the shard's binary hash prefix.

    Each shard holds at most ``max_bytes`` of text, except that an oversized document gets its own shard. Hashing both
    id and text avoids skew from a large source or a heavily duplicated text. Rows with the same id and text cannot be
    split by hash; if they exceed the limit, they go to overflow shards with a numeric suffix.

    Null and empty texts count as 0 bytes, null ids are hashed like any other id, and a bucket exactly at the limit is
    not split. An existing ``shard`` column is replaced. Empty input returns no rows.
    """
    row_hash = shiftrightunsigned(xxhash64("doc_id", "text"), 64 - HASH_BITS).alias(
        "hash"
    )
    levels = _build_shard_directory(
        docs.select(row_hash, document_bytes().alias("bytes")), max_bytes
    )
    df = docs.select(
        row_hash, document_bytes().alias("bytes"), struct("*").alias("row")
    )
    df = df.withColumns({"shard": lit(None), "overflows": lit(None)})
    for bits, entries in levels:
        joined_df = entries.join_to(df.withColumn("cell", _hash_prefix(bits)), "left")
        shard_cols = {
            "shard": coalesce("shard", "bucket"),
            "overflows": coalesce("overflows", "too_many"),
        }
        df = joined_df.withColumns(shard_cols).select(df.columns)
    if any(entries.measured["overflowing"] for _, entries in levels):
        df = df.filter(~col("overflows")).union(
            _assign_overflow_shards(df.filter("overflows"), max_bytes)
        )
    return df.select(col("row").withField("shard", col("shard")).alias("row")).select(
        "row.*"
    )


def write_shards(docs: DataFrame, path: str, max_bytes: int) -> None:
    """Shard ``docs`` and write one Parquet file per ``shard=...`` partition under ``path``, which must not exist."""
    sharded_df = assign_shards(docs, max_bytes).repartition(
        shuffle_partitions(docs.sparkSession), "shard"
    )
    sharded_df.write.partitionBy("shard").parquet(path)


def _build_shard_directory(
    sizes_df: DataFrame, max_bytes: int
) -> list[tuple[int, LookupTable]]:
    """Return each level's prefix length and entries. Entries with a null ``bucket`` continue in the next level."""
    pending_df, metrics = checkpoint_with_metrics(sizes_df, total=F.sum("bytes"))
    prev_bits = 0
    bits = (
        math.ceil(math.log2(max((metrics["total"] or 0) / max_bytes, 1))) + SPARE_BITS
    )
    levels = []
    while True:
        entries = LookupTable(
            _build_directory_entries(pending_df, prev_bits, bits, max_bytes),
            ["cell"],
            load="rows",
            unsettled=count_if(isnull("bucket")),
            overflowing=count_if("too_many"),
        )
        levels.append((bits, entries))
        if not entries.measured["unsettled"]:
            return levels
        joined_df = entries.join_to(pending_df.withColumn("cell", _hash_prefix(bits)))
        pending_df = checkpoint(
            joined_df.filter(isnull("bucket")).select(pending_df.columns)
        )
        prev_bits = bits
        bits = min(bits + LEVEL_BITS, HASH_BITS)


def _build_directory_entries(
    sizes_df: DataFrame, prev_bits: int, bits: int, max_bytes: int
) -> DataFrame:
    """Map each populated hash prefix of length ``bits`` to its shallowest enclosing bucket that is not split."""
    prefix_stats_df = sizes_df.groupBy(_hash_prefix(bits).alias("cell")).agg(
        count("*").alias("rows"),
        F.sum("bytes").alias("bytes"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    ancestors_df = prefix_stats_df.withColumn(
        "depth", explode(sequence(lit(prev_bits), lit(bits)))
    ).withColumn("prefix", call_function("shiftright", "cell", bits - col("depth")))
    within_limit = F.sum("bytes") <= max_bytes
    has_single_hash = F.min("low") == F.max("high")
    buckets_df = ancestors_df.groupBy("depth", "prefix").agg(
        (within_limit | has_single_hash).alias("stays"),
        (~within_limit & (F.sum("rows") > 1)).alias("too_many"),
    )
    depth = when(col("stays"), col("depth"))
    bucket_name = concat(lit("b"), lpad(F.bin("prefix"), col("depth"), lit("0")))
    return (
        ancestors_df.join(buckets_df.filter("stays"), ["depth", "prefix"], "left")
        .groupBy("cell", "rows")
        .agg(
            min_by(bucket_name, depth).alias("bucket"),
            min_by("too_many", depth).alias("too_many"),
        )
    )


def _assign_overflow_shards(duplicates_df: DataFrame, max_bytes: int) -> DataFrame:
    """Split the duplicate rows of each oversized bucket into numbered shards sized by ``max_bytes``."""
    overflow_index = floor(
        col("number") / greatest(floor(max_bytes / col("bytes")), lit(1))
    )
    return (
        with_duplicate_index(duplicates_df, "shard")
        .withColumn("shard", concat_ws("-", "shard", overflow_index))
        .select(duplicates_df.columns)
    )


def _hash_prefix(bits: int) -> Column:
    return shiftright("hash", HASH_BITS - bits)
