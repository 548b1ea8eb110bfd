"""Parallelism helpers for inputs and actions that are too small to use all cores."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallymill.paths import Location
from tallymill.plans.lineage import checkpoint

Result = TypeVar("Result")

SPLIT_BYTES = 128 << 20
BYTES_PER_TASK = 256 << 10
TASKS_PER_CORE = 4
MAX_CONCURRENT_ACTIONS = 8


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution (AQE) coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def tasks_for(spark: SparkSession, amount: float, worthwhile: int, limit: int) -> int:
    """Return the number of tasks to use for ``amount`` units of work.

    Uses up to one task per core while each gets at least ``worthwhile`` units, and adds tasks as needed to keep each
    within ``limit``.
    """
    return max(
        1,
        min(spark.sparkContext.defaultParallelism, int(amount // worthwhile)),
        math.ceil(amount / limit),
    )


def file_count(df: DataFrame) -> int:
    """Return the number of input files, avoiding the JVM call per file that ``DataFrame.inputFiles`` makes."""
    return len(df._jdf.inputFiles())


def repartition_small_input(
    df: DataFrame, bytes_per_task: int = BYTES_PER_TASK, store: bool = False
) -> DataFrame:
    """Repartition an input of a few small files to increase parallelism for compute-heavy work.

    Inputs that already have enough splits are returned unchanged, so large scans are never shuffled.
    With ``store``, a repartitioned result is also checkpointed, for callers that read it many times.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if file_count(df) >= cores:
        return df
    files = df.inputFiles()
    total_bytes = sum(Location.of_uri(spark, file).size() for file in files)
    num_partitions = min(cores, total_bytes // bytes_per_task)
    if len(files) >= num_partitions or total_bytes >= cores * SPLIT_BYTES:
        return df
    return (
        checkpoint(df.repartition(num_partitions))
        if store
        else df.repartition(num_partitions)
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
