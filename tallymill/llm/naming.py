"""Sort-based dictionary encoding: two byte strings get the same integer id if and only if they are equal."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, isnotnull, isnull, xxhash64

from tallymill.llm.batches import mark_run_starts
from tallymill.plans.lineage import checkpoint
from tallymill.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

RANKS_PER_PARTITION = 1 << 38


def with_value_ranks(rows: DataFrame, tie_breaker: str) -> DataFrame:
    """Replace the binary column ``value`` with an integer id column, ``name``.

    Rows are range-partitioned and sorted, and each task numbers its runs of equal values. Sorting by hash first keeps
    the range bounds small, but equality is checked on the bytes. The integer column ``tie_breaker`` spreads a skewed
    value over multiple partitions; the few values at partition boundaries are then reconciled to one id each.
    """
    sorted_rows = (
        rows.withColumn("route", xxhash64("value"))
        .repartitionByRange("route", tie_breaker)
        .sortWithinPartitions("route", "value")
        .drop(tie_breaker)
    )
    schema = sorted_rows.withColumnRenamed("route", "name").schema.toNullable()
    numbered = checkpoint(sorted_rows.mapInArrow(number_runs, schema))
    boundary_runs = numbered.filter(isnotnull("value"))
    canonical_ids = boundary_runs.select(
        "name", F.min("name").over(Window.partitionBy("value")).alias("agreed")
    )
    # Only values that span partitions are remapped: at most one id per partition, barring hash collisions.
    id_mapping = broadcast(canonical_ids.filter(col("name") != col("agreed")))
    encoded = numbered.filter(isnull("value")).join(id_mapping, "name", "left")
    return encoded.withColumn("name", coalesce("agreed", "name")).drop(
        "value", "agreed"
    )


def number_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign an id to each run of equal values in a sorted partition.

    Yields the rows with ``name`` in place of ``route`` and a null ``value``, followed by one row, with its ``value``
    retained, for each run at a partition boundary.
    """
    last_id = TaskContext.get().partitionId() * RANKS_PER_PARTITION
    last_value = None
    boundary_runs = None
    for batch in batches:
        values = batch["value"]
        run_starts = mark_run_starts(batch["value"], last_value)
        ids = last_id + np.cumsum(run_starts)
        last_id, last_value = ids[-1], values[-1]
        with_ids = pa.record_batch([*batch.columns, ids], [*batch.column_names, "name"])
        runs = (
            with_ids.filter(run_starts)
            if boundary_runs is None
            else pa.concat_batches([boundary_runs, with_ids.filter(run_starts)])
        )
        hashes = runs["route"]
        boundary_runs = runs.filter(
            pc.or_(pc.equal(hashes, hashes[0]), pc.equal(hashes, hashes[-1]))
        )
        nulls = pa.nulls(len(batch), values.type)
        yield with_ids.set_column(
            with_ids.schema.get_field_index("value"), "value", nulls
        ).drop_columns("route")
    if boundary_runs is not None:
        yield boundary_runs.drop_columns("route")
