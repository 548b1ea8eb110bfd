"""Train/test splits of ratings based on file order (``line_no``)."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tallymill.ingest.ratings import RATING_SCHEMA
from tallymill.operators.ordering import (
    with_row_number,
    with_row_number_per_group,
    with_tile,
)
from tallymill.paths import Location


def with_rating_number(ratings: DataFrame) -> DataFrame:
    """Add ``rating_no``, the 1-based row number within each user's ratings."""
    return with_row_number_per_group(
        ratings, ["user_id"], ["line_no"], "rating_no", first=1
    )


def is_held_out(
    numbered: DataFrame, first: int, last: int, max_test_rows: int | None = None
) -> Column:
    """Return a predicate matching each user's ratings ``first`` to ``last``, inclusive.

    If ``max_test_rows`` is set, at most that many rows match in total, taken in file order.
    """
    in_range = col("rating_no").between(first, last)
    if max_test_rows is None:
        return in_range
    eligible, _ = with_row_number(
        numbered.filter(in_range).select("line_no"), ["line_no"], "position"
    )
    cutoff_row = eligible.filter(col("position") == max_test_rows).first()
    return in_range & (col("line_no") < cutoff_row.line_no) if cutoff_row else in_range


def with_consecutive_folds(ratings: DataFrame, num_folds: int) -> DataFrame:
    """Add a 1-based ``fold``. Folds are contiguous ranges of the file whose sizes differ by at most one row."""
    return with_tile(ratings, ["line_no"], num_folds, "fold")


def fold_test_conditions(num_folds: int) -> dict[str, Column]:
    """Return the test-set predicate for each cross-validation ``fold``, for use with ``write_splits``."""
    return {str(fold): col("fold") == fold for fold in range(1, num_folds + 1)}


def write_splits(
    ratings: DataFrame, test_conditions: Mapping[str, Column], path: str | Location
) -> None:
    """Write the partitions ``split=<name>/part=test`` and ``.../part=base`` for each named test condition.

    Each set is sorted by user and item across its files. Rows are replicated to their splits after repartitioning, so
    all sets share a single shuffle.
    """
    sort_cols = ["user_id", "item_id", "line_no"]
    assignments = [
        struct(
            lit(name).alias("split"),
            when(is_test, "test").otherwise("base").alias("part"),
        )
        for name, is_test in test_conditions.items()
    ]
    exploded = ratings.repartitionByRange(*sort_cols).select(
        "line_no", *RATING_SCHEMA, inline(array(*assignments))
    )
    exploded.sortWithinPartitions("split", "part", *sort_cols).write.partitionBy(
        "split", "part"
    ).parquet(str(path))
