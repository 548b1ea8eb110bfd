"""Detect benchmark contamination in training documents using only DataFrame operations.

A 20-shingle item inside a 20,000-shingle document has a Jaccard similarity of 0.001, too low for fixed-length MinHash
signatures to detect. Items are therefore bucketed by size, and each bucket has its own signature length:

- An item's signature is its ``k`` smallest shingle hashes, where ``k`` is one more than the number of missing shingles
  allowed for the largest item in its bucket. Any document that meets the containment threshold must share one of them.
  Hashes shared by several items are ranked last, so that a common template does not pair all of those items with every
  document that contains it.
- A document's signature is also its smallest hashes, up to the maximum signature hash across the buckets whose items
  it is large enough to contain.

Candidate pairs that share a hash are verified against the actual shingles, so there are no false negatives or false
positives.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    ceil,
    col,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    transform,
    unhex,
    when,
    xxhash64,
)

from tallymill.functions.generators import eval_once
from tallymill.functions.text import unicode_lower
from tallymill.llm.documents import (
    document_key,
    extract_document_id,
    document_text,
    exclude_documents,
)
from tallymill.operators.joins import LookupTable
from tallymill.plans.lineage import checkpoint

SHINGLE_WORDS, THRESHOLD = 5, 0.8

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_LOWEST_HASH = -(1 << 63)


def find_overlaps(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Find documents that contain at least a ``threshold`` fraction of a benchmark item's distinct word shingles.

    ``items`` has columns ``item_id`` and ``text``. Words are lowercased runs of letters and digits, so matching ignores
    case, punctuation and layout. Returns one row per matching pair, with ``doc_key``, ``doc_id``, ``item_id``,
    ``shared_shingles``, ``item_shingles`` and ``containment``.

    An item shorter than one shingle is matched as a single phrase. Texts that are null or have no words never match, on
    either side. Long texts are not truncated. The threshold is inclusive. Null ids are preserved, and duplicate rows
    are reported once. If either input is empty, no rows are returned. Other columns are ignored, regardless of name.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, got {threshold}"
        )
    shingled = checkpoint(_shingle_items(items, shingle_words))
    # Deduplicate items with identical word sequences so that each is searched for only once.
    distinct_items = shingled.drop("item_id").dropDuplicates(["item"])
    signatures = checkpoint(_item_signatures(distinct_items, threshold))
    buckets = (
        signatures.groupBy("width", "size_bound")
        .agg(
            F.min(_min_shared_shingles(col("size"), threshold)).alias("needed"),
            F.max("minhash").alias("ceiling"),
        )
        .collect()
    )
    signature_index = LookupTable(
        signatures.select("item", "width", "minhash"), ["minhash"]
    )
    doc_hashes = _with_words(docs.select(document_key(), "text")).select(
        "doc_key", explode(_document_signature(buckets)).alias("minhash")
    )
    candidates = checkpoint(
        signature_index.join_to_few(doc_hashes).drop("minhash").distinct()
    )
    verified_pairs = _verify_candidates(docs, candidates, distinct_items, threshold)
    overlaps = LookupTable(
        shingled.select("item", "item_id").distinct(), ["item"]
    ).join_to(verified_pairs)
    return overlaps.select(
        "doc_key",
        extract_document_id(col("doc_key")).alias("doc_id"),
        "item_id",
        col("shared").alias("shared_shingles"),
        col("size").cast("bigint").alias("item_shingles"),
        (col("shared") / col("size")).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_overlaps`` matches to a benchmark item, preserving all columns."""
    return exclude_documents(docs, find_overlaps(docs, items, shingle_words, threshold))


def _shingle_items(items: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each item's shingles, hashes and bucket key (shingle ``width`` and a power-of-two ``size_bound``)."""
    tokenized = _with_words(items.select("item_id", "text")).filter(F.size("words") > 0)
    width = least(F.size("words"), lit(shingle_words))
    shingled = tokenized.select(
        "item_id",
        unhex(sha2(concat_ws(" ", "words"), 256)).alias("item"),
        width.alias("width"),
        array_distinct(_map_shingles(width, _join_words)).alias("shingles"),
        array_distinct(_map_shingles(width, xxhash64)).alias("hashes"),
    )
    size = F.size("shingles")
    return shingled.withColumns(
        {"size": size, "size_bound": F.pow(2, length(F.bin(size - 1))).cast("int")}
    )


def _item_signatures(items: DataFrame, threshold: float) -> DataFrame:
    """Compute item signatures, returning one row per item and ``minhash``."""
    hashes = items.select(
        "item", "width", "size", "size_bound", explode("hashes").alias("minhash")
    )
    shared_hashes = LookupTable(
        hashes.groupBy("minhash").count().filter(col("count") > 1),
        ["minhash"],
        load="count",
    )
    rank = row_number().over(
        Window.partitionBy("item").orderBy(asc_nulls_first("count"), "minhash")
    )
    signature_length = (
        col("size_bound") - _min_shared_shingles(col("size_bound"), threshold) + 1
    )
    return (
        shared_hashes.join_to(hashes, "left")
        .withColumn("place", rank)
        .filter(col("place") <= signature_length)
    )


def _document_signature(buckets: list[Row]) -> Column:
    """Return the document's hashes up to the highest applicable bucket ``ceiling``, for each item shingle width."""

    def build_signature(width: int) -> Column:
        size = F.size("words") - width + 1
        width_buckets = [row for row in buckets if row["width"] == width]
        max_hash = greatest(
            lit(_LOWEST_HASH),
            *[when(size >= row["needed"], row["ceiling"]) for row in width_buckets],
        )
        return F.filter(
            _map_shingles(lit(width), xxhash64),
            lambda shingle_hash: shingle_hash <= max_hash,
        )

    widths = sorted({row["width"] for row in buckets})
    return (
        concat(*map(build_signature, widths))
        if widths
        else array().cast("array<bigint>")
    )


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, items: DataFrame, threshold: float
) -> DataFrame:
    """Count each candidate pair's shared shingles by exact text match, and keep the pairs that meet the threshold."""
    candidate_items = items.select("item", "size", "shingles").join(
        candidates.groupBy("item").count(), "item"
    )
    candidate_items = LookupTable(candidate_items, ["item"], load="count")
    pair_shingles = candidate_items.join_to(candidates).select(
        "doc_key", "item", "size", explode("shingles").alias("shingle")
    )

    candidate_docs = LookupTable(
        candidates.select("doc_key", "width").distinct(), ["doc_key"]
    )
    doc_shingles = _with_words(
        candidate_docs.join_to_few(docs.select(document_key(), "text"))
    ).select(
        "doc_key", explode(_map_shingles(col("width"), _join_words)).alias("shingle")
    )
    item_shingles = LookupTable(
        candidate_items.rows.select(explode("shingles").alias("shingle")).distinct(),
        ["shingle"],
    )
    matches = pair_shingles.join(
        item_shingles.join_to(doc_shingles, "left_semi").distinct(),
        ["doc_key", "shingle"],
        "left_semi",
    )
    match_counts = matches.groupBy("doc_key", "item", "size").agg(
        count("*").alias("shared")
    )
    return match_counts.filter(
        col("shared") >= _min_shared_shingles(col("size"), threshold)
    )


def _with_words(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "words",
        eval_once(
            regexp_extract_all(unicode_lower(document_text()), lit(_WORD_PATTERN), 0)
        ),
    ).drop("text")


def _map_shingles(width: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the word array of each shingle."""
    shingle_count = F.size("words") - width + 1
    starts = when(shingle_count > 0, sequence(lit(1), shingle_count)).otherwise(
        array().cast("array<int>")
    )
    return transform(starts, lambda start: func(F.slice("words", start, width)))


def _join_words(words: Column) -> Column:
    return concat_ws(" ", words)


def _min_shared_shingles(size: Column, threshold: float) -> Column:
    """Return how many of ``size`` shingles must match to meet the threshold, allowing for floating-point error."""
    return greatest(ceil(size * threshold - 1e-9), lit(1))
