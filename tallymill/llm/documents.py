"""Helpers for reading and filtering document tables.

Operators select only the columns they need, usually ``doc_id`` and ``text``, so other input columns cannot collide with
internal ones. Ids may be null or duplicated, so decisions are joined to rows on ``document_key``, not on the id alone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    crc32,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from tallymill.functions.text import null_to_empty, decode_utf8
from tallymill.operators.joins import LookupTable
from tallymill.operators.ordering import with_row_number_per_group
from tallymill.plans.lineage import checkpoint


def document_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def document_text() -> Column:
    """Return the ``text`` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return null_to_empty(decode_utf8(col("text"))).alias("text")


def document_key() -> Column:
    """Build a non-null join key that sorts by id (nulls last) and distinguishes different texts with the same id."""
    return struct(
        isnull("doc_id").alias("no_id"),
        coalesce(document_id(), lit(0)).alias("id"),
        xxhash64("text").alias("text_hash"),
    ).alias("doc_key")


def extract_document_id(doc_key: Column) -> Column:
    """Extract the original ``doc_id`` from a document key."""
    return when(~doc_key["no_id"], doc_key["id"])


def in_fold(fold: int, fold_count: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``fold_count`` equals ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % fold_count).eqNullSafe(fold)


def with_duplicate_index(df: DataFrame, key: str) -> DataFrame:
    """Add a zero-based ``number`` within each ``key`` to distinguish identical rows. It is stable across retries."""
    with_row_ids = checkpoint(df.withColumn("copy", monotonically_increasing_id()))
    return with_row_number_per_group(with_row_ids, [key], ["copy"], "number").drop(
        "copy"
    )


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``exclusions`` on ``doc_key``, preserving all columns."""
    excluded_keys = LookupTable(exclusions.select("doc_key").distinct(), ["doc_key"])
    return excluded_keys.join_to_few(_keyed_rows(docs), "left_anti").select("row.*")


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that are marked as kept, deduplicated by document key.

    ``decisions`` must have a ``doc_key`` and a ``kept`` flag for every input row.
    """
    key_decisions = decisions.groupBy("doc_key").agg(
        F.max("kept").alias("kept"), count("*").alias("copies")
    )
    affected_keys = LookupTable(
        key_decisions.filter(~col("kept") | (col("copies") > 1)),
        ["doc_key"],
        load="copies",
        repeated=count_if("kept"),
    )
    result = affected_keys.join_to_few(_keyed_rows(docs), "left_anti").select("row")
    if affected_keys.measured["repeated"]:
        duplicates = affected_keys.join_to_few(_keyed_rows(docs)).filter("kept")
        result = result.union(
            duplicates.groupBy("doc_key")
            .agg(min_by("row", to_json("row")))
            .drop("doc_key")
        )
    return result.select("row.*")


def _keyed_rows(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct alongside its ``doc_key`` to avoid column name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))
