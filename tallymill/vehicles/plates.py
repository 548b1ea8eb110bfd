"""Operators over vehicle passes.

The archive keeps the field names of the capture system: ``clxxbh`` is the record ID, ``hphm`` the plate (string
or UTF-8 bytes) and ``puid`` the device. Plates are never trimmed or case-folded, and rows are not deduplicated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    desc,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    split,
    xxhash64,
)

from tallymill.functions.text import has_content, null_to_empty, decode_utf8
from tallymill.operators.ordering import top_rows, top_rows_per_group

# Placeholder values that devices report for unreadable plates.
PLACEHOLDER_PLATES = (
    "-",
    "?",
    "无牌",
    "00000000",
    "XXXXXXX",
    "11111111",
    "0",
    "车牌",
    "未知",
    "未识别",
    "无车牌",
)

# 2^14 HyperLogLog registers give a standard error of 0.8%. Sketches of low-traffic devices stay sparse and far smaller.
SKETCH_BITS = 14


def is_readable(plate: Column) -> Column:
    """Return a filter condition that excludes null plates, empty plates and exact placeholder matches."""
    return ~plate.isin("", *PLACEHOLDER_PLATES)


def count_plates(passes: DataFrame, plate_col: str = "hphm") -> DataFrame:
    """Count ``passes`` per ``plate``. Downstream filters on ``plate`` are pushed below the aggregation."""
    return passes.groupBy(decode_utf8(col(plate_col)).alias("plate")).agg(
        count("*").alias("passes")
    )


def count_readable_plates(passes: DataFrame, plate_col: str = "hphm") -> DataFrame:
    """Count passes per plate, excluding placeholders."""
    return count_plates(passes, plate_col).filter(is_readable(col("plate")))


def count_plates_without_fragments(
    passes: DataFrame, plate_col: str = "hphm"
) -> DataFrame:
    """Count passes per plate, excluding placeholders and their substrings, such as '00' or '识别'."""
    substrings = {
        text[start:stop]
        for text in PLACEHOLDER_PLATES
        for stop in range(len(text) + 1)
        for start in range(stop)
    }
    return count_plates(passes, plate_col).filter(
        ~col("plate").isin("", *sorted(substrings))
    )


def most_frequent_plates(passes: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent non-blank plates, including placeholders. Ties are broken by plate ascending."""
    return top_rows(
        count_plates(passes).filter(has_content(col("plate"))),
        [desc("passes"), "plate"],
        limit,
    )


def first_plates_by_parts(passes: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top non-blank plates, ordered by first space-separated part descending, then second ascending."""
    parts = split("plate", " ", 3)
    counts = count_plates(passes).filter(has_content(col("plate")))
    with_sort_keys = counts.withColumns(
        {"first": parts[0], "second": null_to_empty(get(parts, 1))}
    )
    return top_rows(with_sort_keys, [desc("first"), "second", "plate"], limit).drop(
        "first", "second"
    )


def preview_table(spark: SparkSession, table: str, limit: int = 10) -> DataFrame:
    """Return ``limit`` arbitrary records from a catalog table with the plate decoded. The scan stops at the limit."""
    return (
        spark.table(table)
        .select("clxxbh", decode_utf8(col("hphm")).alias("hphm"), "puid")
        .limit(limit)
    )


def daily_top_plates(passes: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent readable plates per device and day. Ties are broken by plate ascending."""
    counts = (
        _select_readable_passes(passes)
        .groupBy("device", "pass_date", "plate")
        .agg(count("*").alias("passes"))
    )
    top_plates = top_rows_per_group(
        counts, ["device", "pass_date"], [desc("passes"), "plate"], limit
    )
    return top_plates.select("device", "pass_date", "place", "plate", "passes")


def daily_traffic(passes: DataFrame) -> DataFrame:
    """Return the exact count of readable ``passes`` and approximate distinct ``vehicles`` per device and day."""
    return (
        _select_readable_passes(passes)
        .groupBy("device", "pass_date")
        .agg(
            count("*").alias("passes"),
            hll_sketch_estimate(hll_sketch_agg(xxhash64("plate"), SKETCH_BITS)).alias(
                "vehicles"
            ),
        )
    )


def _select_readable_passes(passes: DataFrame) -> DataFrame:
    return (
        passes.filter(col("puid").isNotNull() & col("passed_at").isNotNull())
        .select(
            col("puid").alias("device"),
            col("passed_at").cast("date").alias("pass_date"),
            decode_utf8(col("hphm")).alias("plate"),
        )
        .filter(is_readable(col("plate")))
    )
