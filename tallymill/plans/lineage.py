"""Checkpoint and cache intermediate results in ways that tolerate executor loss."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame

from tallymill.paths import Location
from tallymill.plans.workspace import enable_checkpoints

_temporary_folders: ContextVar[list[Location] | None] = ContextVar(
    "temporary_folders", default=None
)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` in the shared checkpoint directory, pinning their order and partitioning."""
    enable_checkpoints(rows.sparkSession)
    checkpointed = rows.checkpoint()
    spark = rows.sparkSession
    plan = checkpointed._jdf.logicalPlan()
    if (checkpoint_dirs := _temporary_folders.get()) is not None:
        checkpoint_dirs.append(Location(spark, plan.rdd().getCheckpointFile().get()))
    if plan.stats().sizeInBytes() >= 1 << 63:
        # Reset the statistics: a join's size estimate is the product of its inputs', so it grows unbounded in a loop.
        return DataFrame(
            spark._jsparkSession.internalCreateDataFrame(
                plan.rdd(), plan.schema(), False
            ),
            spark,
        )
    return checkpointed


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and evaluate global numeric aggregates over them in the same pass."""
    # Avoid the Observation class: in Spark 4.1 it leaves the session unserialisable, after which every
    # MLlib model that has a training summary fails to predict.
    observed = rows.observe(
        "measures", *[metric.alias(name) for name, metric in metrics.items()]
    )
    checkpointed = checkpoint(observed)
    values = json.loads(
        observed._jdf.queryExecution().observedMetrics().apply("measures").json()
    )
    return checkpointed, {
        name: float(value) if isinstance(value, str) else value
        for name, value in values.items()
    }


@contextmanager
def temporary_checkpoints() -> Iterator[None]:
    """Delete checkpoints written in the ``with`` block on exit. DataFrames derived from them become unusable."""
    checkpoint_dirs: list[Location] = []
    token = _temporary_folders.set(checkpoint_dirs)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for checkpoint_dir in checkpoint_dirs:
            checkpoint_dir.remove()


@contextmanager
def releasing_shuffles(rows: DataFrame) -> Iterator[DataFrame]:
    """Clean up shuffle files after a ``with`` block that checkpoints ``rows``, without waiting for GC."""
    yield rows
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in memory or on disk for the ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
