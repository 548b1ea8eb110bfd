"""Replay stored tables as streams of size-limited micro-batches for backfills."""

import json
import re
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit

from tallymill.paths import Location
from tallymill.plans.parallelism import SPLIT_BYTES, file_count, tasks_for
from tallymill.sources.tables import SCHEMAS, read_table, table_path
from tallymill.streaming.sources import MESSAGE_TABLE, Subscription, file_stream

MIN_REPLAY_BATCHES = 3
MIN_FILE_BYTES = 1 << 20

# Approximate maximum input size per cluster core in a replayed batch.
BYTES_PER_CORE = 4 * SPLIT_BYTES

# Jobs that commit offsets need this order to guarantee that everything below a committed offset has been read.
OFFSET_ORDER = ("topic", "partition_no", "log_offset")


def replay_messages(
    spark: SparkSession,
    data_dir: str,
    job_dir: Location,
    subscription: Subscription,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Stream the messages in the stored log that ``subscription`` has not consumed yet."""
    return replay_table(
        spark, data_dir, MESSAGE_TABLE, job_dir, subscription.select, order_by
    )


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job_dir: Location,
    filter_rows: Callable[[DataFrame], DataFrame] = lambda df: df,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Stream the rows of ``table`` selected by ``filter_rows``.

    The last ``order_by`` column increases across batches within each group of the preceding columns.

    Only files containing selected rows are streamed, in place. If they are too few or out of order, the rows are first
    repartitioned into staging files. The replay config is saved in ``job_dir`` and reused when the job restarts.
    """
    config_path = job_dir / "replay.json"
    if not config_path.exists():
        df = read_table(spark, data_dir, table)
        table_dir = Location(spark, table_path(data_dir, table))
        total_files = file_count(df)
        file_names = []
        size_bytes = table_dir.size()
        is_ordered = False
        if total_files >= MIN_REPLAY_BATCHES:
            file_names, size_bytes, is_ordered = _find_files(
                filter_rows(df.withColumn("file", col("_metadata"))),
                table_dir,
                order_by,
            )
        if len(file_names) >= MIN_REPLAY_BATCHES and is_ordered:
            path = (
                table_dir
                if len(file_names) == total_files
                else table_dir / _build_glob_pattern(file_names)
            )
            num_files = len(file_names)
        else:
            path = job_dir / f"queue-{uuid.uuid4().hex}"
            num_files = _write_replay_files(filter_rows(df), size_bytes, path, order_by)
        num_batches = max(
            MIN_REPLAY_BATCHES,
            size_bytes // (BYTES_PER_CORE * spark.sparkContext.defaultParallelism),
        )
        config_path.write_text(
            json.dumps(
                {
                    "folder": str(path),
                    "files_per_batch": max(num_files // num_batches, 1),
                }
            )
        )
    return filter_rows(
        file_stream(spark, schema=SCHEMAS[table], **json.loads(config_path.read_text()))
    )


def _find_files(
    df: DataFrame, table_dir: Location, order_by: Sequence[str]
) -> tuple[list[str], int, bool]:
    """Return the source file names, their total size, and whether reading them oldest first keeps the rows in order."""
    *group_cols, sort_col = order_by or [lit(0)]
    modified_at = col("file.file_modification_time")
    file_ranges = df.groupBy(
        "file.file_path", "file.file_size", modified_at.alias("age"), *group_cols
    ).agg(F.min(sort_col).alias("first"), F.max(sort_col).alias("last"))
    out_of_order = lit(False)
    if order_by:
        window = Window.partitionBy(*group_cols or [lit(0)]).orderBy("age")
        out_of_order = (lag("age").over(window) == col("age")) | (
            lag("last").over(window) > col("first")
        )
    files = (
        file_ranges.withColumn("late", out_of_order)
        .groupBy("file_path", "file_size")
        .agg(F.max("late"))
        .collect()
    )
    file_names = sorted(
        str(Location.of_uri(df.sparkSession, uri)).removeprefix(f"{table_dir}/")
        for uri, _, _ in files
    )
    return (
        file_names,
        sum(size for _, size, _ in files),
        not any(is_out_of_order for _, _, is_out_of_order in files),
    )


def _build_glob_pattern(file_names: Sequence[str]) -> str:
    """Build a glob pattern that matches exactly the given file names."""
    return (
        "{"
        + ",".join(re.sub(r"[][{}*?,\\]", r"\\\g<0>", name) for name in file_names)
        + "}"
    )


def _write_replay_files(
    df: DataFrame, size_bytes: int, output_dir: Location, order_by: Sequence[str]
) -> int:
    """Write ``df`` to enough files for several batches and return the file count."""
    num_partitions = MIN_REPLAY_BATCHES * tasks_for(
        df.sparkSession, size_bytes / MIN_REPLAY_BATCHES, MIN_FILE_BYTES, SPLIT_BYTES
    )
    (
        df.repartitionByRange(num_partitions, order_by[-1])
        if order_by
        else df.repartition(num_partitions)
    ).write.parquet(str(output_dir))
    files = output_dir.children("part-")
    if order_by:
        # The file source reads in modification time order, so the times must follow the range partition order.
        base_epoch_seconds = int(time.time()) - num_partitions
        for file in files:
            file.set_modified(
                (base_epoch_seconds + int(file.name.split("-")[1])) * 1000
            )
    return len(files)
