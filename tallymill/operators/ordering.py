"""Row numbers, running totals and top-k lists without a single-partition window.

The rows are range-partitioned and sorted. A small per-partition summary then provides the starting offset of
each partition.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tallymill.functions.vectors import literal_array
from tallymill.operators.joins import LookupTable
from tallymill.plans.lineage import checkpoint
from tallymill.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

Order = Sequence[Column | str]


def top_rows(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``order`` with a leading 1-based ``place``. Each task keeps only its local top k."""
    top_k = df.orderBy(*order).limit(k)
    return top_k.select(
        (monotonically_increasing_id() + 1).cast("int").alias("place"), "*"
    )


def top_rows_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit on both sides of the shuffle, so a skewed group sends only ``k`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("place", rank).filter(col("place") <= k)


def with_row_number(
    df: DataFrame, order: Order, name: str, first: int = 0
) -> tuple[DataFrame, int]:
    """Add consecutive row numbers in ``order``, starting at ``first``. Also returns the row count."""
    sorted_df = _range_partition_and_sort(df, order, name)
    stats = _aggregate_partitions(
        sorted_df, {"rows": count("*"), "first_id": F.min(name)}
    )
    starts = accumulate(stats["rows"], initial=first)
    offsets = [start - first_id for start, first_id in zip(starts, stats["first_id"])]
    return sorted_df.withColumn(name, col(name) + _lookup_by_partition(offsets)).drop(
        "_range"
    ), sum(stats["rows"])


def with_tile(df: DataFrame, order: Order, num_tiles: int, name: str) -> DataFrame:
    """Assign rows, in ``order``, to consecutive tiles numbered from 1 whose sizes differ by at most one."""
    numbered, row_count = with_row_number(df, order, name)
    tile = call_function("div", col(name) * num_tiles, lit(max(row_count, 1))) + 1
    return numbered.withColumn(name, tile.cast("int"))


def with_row_number_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Order, name: str, first: int = 0
) -> DataFrame:
    """Number the rows of each non-null group in ``order``. A skewed group can span any number of partitions."""
    sorted_df = _range_partition_and_sort(df, [*group_cols, *order], name)
    stats = sorted_df.groupBy("_range", *group_cols).agg(
        F.min(name).alias("_first_id"), count("*").alias("_rows")
    )
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    ) - col("_rows")
    offsets = stats.withColumn("_shift", first + preceding_rows - col("_first_id"))
    joined = LookupTable(offsets, ["_range", *group_cols], load="_rows").join_to(
        sorted_df
    )
    return joined.select(*df.columns, (col(name) + col("_shift")).alias(name))


def with_running_totals(
    df: DataFrame, order: Order, totals: Mapping[str, str]
) -> tuple[DataFrame, dict[str, int]]:
    """Add running totals of integer columns in ``order``, including the current row.

    ``totals`` maps output columns to input columns. Also returns the grand totals, keyed by output column.
    """
    schema = df.withColumns(
        {name: lit(0).cast("bigint") for name in totals}
    ).schema.toNullable()
    local_totals = df.orderBy(*order).mapInArrow(partial(_accumulate, totals), schema)
    sorted_df = checkpoint(local_totals.withColumn("_range", spark_partition_id()))
    sums = _aggregate_partitions(
        sorted_df, {name: F.sum(column) for name, column in totals.items()}
    )
    running = {
        name: col(name) + _lookup_by_partition(list(accumulate(sums[name], initial=0)))
        for name in totals
    }
    return sorted_df.withColumns(running).drop("_range"), {
        name: sum(values) for name, values in sums.items()
    }


def _accumulate(
    totals: Mapping[str, str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute running totals within one sorted partition. A window function would add a second shuffle."""
    offsets = dict.fromkeys(totals, 0)
    for batch in batches:
        for name, column in totals.items():
            running = offsets[name] + np.cumsum(
                batch[column].fill_null(0).to_numpy(), dtype=np.int64
            )
            offsets[name], batch = running[-1], batch.append_column(
                name, pa.array(running)
            )
        yield batch


def _range_partition_and_sort(df: DataFrame, order: Order, name: str) -> DataFrame:
    """Sort, then add the partition ID (``_range``) and a row ID consecutive within it. Checkpointing pins both."""
    id_cols = {"_range": spark_partition_id(), name: monotonically_increasing_id()}
    return checkpoint(df.orderBy(*order).withColumns(id_cols))


def _aggregate_partitions(
    sorted_df: DataFrame, metrics: Mapping[str, Column]
) -> dict[str, list[int]]:
    """Collect each metric as a list indexed by partition ID, with 0 for empty partitions."""
    summary = sorted_df.groupBy("_range").agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    stats = {row["_range"]: row.asDict() for row in summary.collect()}
    partition_ids = range(max(stats, default=0) + 1)
    return {
        name: [
            stats.get(partition_id, {}).get(name) or 0 for partition_id in partition_ids
        ]
        for name in metrics
    }


def _lookup_by_partition(values: Sequence[int]) -> Column:
    return literal_array(values, "bigint")[col("_range")]
