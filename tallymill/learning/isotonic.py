"""Distributed isotonic regression that keeps the fitted curve in a DataFrame, regardless of its size.

Each task runs the pool adjacent violators algorithm (PAVA) on one sorted range partition. Within a partition, the
global fit is the local fit clamped between two levels, so only those levels need to be computed across partitions.
They are slopes of the lower convex hull of the cumulative label sums. The hull starts from a few vertices per
partition and is refined until no partition has a vertex below it.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    least,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tallymill.functions.vectors import literal_array
from tallymill.learning.data import NoTrainingRows
from tallymill.operators.as_of import join_as_of
from tallymill.plans.lineage import checkpoint
from tallymill.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

POOL_SCHEMA = "first double, last double, weight bigint, total double, mean double, next_first double, next_mean double"


@dataclass(frozen=True)
class IsotonicCurve:
    """A fitted curve where each row of ``steps`` has a constant ``level`` from feature ``first`` to ``last``."""

    steps: DataFrame

    def transform(self, points_df: DataFrame) -> DataFrame:
        """Add a ``prediction`` for ``feature``, linearly interpolated between steps and constant beyond the ends."""
        step, feature = col("_step"), col("feature")
        steps_df = self.steps.select(
            col("first").alias("feature"), struct("*").alias("_step")
        )
        gap_fraction = (feature - step["last"]) / (step["next_first"] - step["last"])
        increment = when(
            feature > step["last"], (step["next_level"] - step["level"]) * gap_fraction
        )
        joined_df = join_as_of(points_df, steps_df, [], "feature")
        return joined_df.withColumn(
            "prediction", step["level"] + zeroifnull(increment)
        ).drop("_step")

    def save(self, path: str) -> None:
        self.steps.write.parquet(path)

    @classmethod
    def load(cls, path: str) -> IsotonicCurve:
        return cls(SparkSession.active().read.parquet(path))


def fit_isotonic(points_df: DataFrame) -> IsotonicCurve:
    """Fit the non-decreasing curve of ``label`` against ``feature`` that minimises the squared error.

    Points with the same feature value are first aggregated into one weighted point. This gives the same fit and
    prevents partition skew from frequent feature values.
    """
    aggregated_df = points_df.groupBy("feature").agg(
        count("*").alias("weight"), F.sum("label").alias("total")
    )
    pools_df = checkpoint(
        aggregated_df.orderBy("feature")
        .mapInArrow(_pool, POOL_SCHEMA)
        .withColumn("range", spark_partition_id())
    )
    pool_sums = struct("weight", "total")
    summary_df = pools_df.groupBy("range").agg(
        F.min("first").alias("first"),
        struct(F.sum("weight"), F.sum("total")).alias("whole"),
        min_by(pool_sums, "first").alias("head"),
        max_by(pool_sums, "first").alias("tail"),
    )
    if not (partitions := sorted(summary_df.collect())):
        raise NoTrainingRows
    lower_bounds, upper_bounds = _fit_boundary_levels(pools_df, partitions)

    def clamp_to_bounds(mean_col: str) -> Column:
        return least(
            greatest(mean_col, _lookup_by_range(partitions, lower_bounds)),
            _lookup_by_range(partitions, upper_bounds),
        )

    has_next_pool = isnotnull("next_first")
    has_next_partition = col("range") != partitions[-1]["range"]
    next_partition_start = [
        _lookup_by_range(partitions, values[1:])
        for values in ([row["first"] for row in partitions], lower_bounds)
    ]
    steps_df = pools_df.select(
        when(col("first") == partitions[0]["first"], -math.inf)
        .otherwise(col("first"))
        .alias("first"),
        "last",
        clamp_to_bounds("mean").alias("level"),
        when(has_next_pool, col("next_first"))
        .when(has_next_partition, next_partition_start[0])
        .alias("next_first"),
        when(has_next_pool, clamp_to_bounds("next_mean"))
        .when(has_next_partition, next_partition_start[1])
        .alias("next_level"),
    )
    return IsotonicCurve(steps_df)


def _fit_boundary_levels(
    pools_df: DataFrame, partitions: list[Row]
) -> tuple[list[float], list[float]]:
    """Return the fitted levels at the start and end of each range partition."""
    cum_weights = list(accumulate((row["whole"][0] for row in partitions), initial=0))
    cum_totals = list(
        accumulate(
            (Fraction(row["whole"][1]) for row in partitions), initial=Fraction(0)
        )
    )
    # Map cumulative weight to cumulative label sum. Fractions keep small differences between large sums exact.
    vertices = dict(zip(cum_weights, cum_totals))
    for i, row in enumerate(partitions):
        vertices.setdefault(
            cum_weights[i] + row["head"][0], cum_totals[i] + Fraction(row["head"][1])
        )
        vertices.setdefault(
            cum_weights[i + 1] - row["tail"][0],
            cum_totals[i + 1] - Fraction(row["tail"][1]),
        )
    while True:
        previous_count, (breakpoints, slopes) = len(vertices), _lower_hull(vertices)
        lower_bounds = [
            slopes[bisect_right(breakpoints, start) - 1] for start in cum_weights[:-1]
        ]
        upper_bounds = [
            slopes[bisect_left(breakpoints, end) - 1] for end in cum_weights[1:]
        ]
        # The vertex furthest below a line comes right after the pools whose mean is less than the line's slope.
        below_slope_conditions = [
            col("mean") < _lookup_by_range(partitions, bounds)
            for bounds in (lower_bounds, upper_bounds)
        ]
        agg_exprs = [
            struct(*[F.sum(when(condition, col(name))) for name in ("weight", "total")])
            for condition in below_slope_conditions
        ]
        for i, (_, *vertex_offsets) in enumerate(
            sorted(pools_df.groupBy("range").agg(*agg_exprs).collect())
        ):
            for weight, total in vertex_offsets:
                vertices.setdefault(
                    cum_weights[i] + (weight or 0), cum_totals[i] + Fraction(total or 0)
                )
        if len(vertices) == previous_count:
            return lower_bounds, upper_bounds


def _lower_hull(vertices: dict[int, Fraction]) -> tuple[list[int], list[float]]:
    """Return the breakpoints of the lower convex hull and the slopes of the segments between them."""
    breakpoints, slopes = [0], []
    for weight in sorted(vertices)[1:]:
        while slopes and vertices[weight] - vertices[breakpoints[-1]] <= slopes[-1] * (
            weight - breakpoints[-1]
        ):
            del breakpoints[-1], slopes[-1]
        slopes.append(
            (vertices[weight] - vertices[breakpoints[-1]]) / (weight - breakpoints[-1])
        )
        breakpoints.append(weight)
    return breakpoints, list(map(float, slopes))


def _lookup_by_range(partitions: list[Row], values: Sequence[float]) -> Column:
    value_by_partition = {row["range"]: value for row, value in zip(partitions, values)}
    return literal_array(
        value_by_partition.get(partition_id, 0.0)
        for partition_id in range(partitions[-1]["range"] + 1)
    )[col("range")]


def _pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run PAVA on a sorted partition, merging adjacent pools until their means are strictly increasing."""
    pools = []
    for batch in batches:
        for end, weight, total in zip(
            *(column.to_numpy().tolist() for column in batch.columns)
        ):
            start = end
            while pools and pools[-1][3] / pools[-1][2] >= total / weight:
                start, _, previous_weight, previous_total = pools.pop()
                weight = weight + previous_weight
                total = total + previous_total
            pools.append((start, end, weight, total))
    if pools:
        starts, ends, weights, totals = np.array(pools, np.float64).T
        means = totals / weights
        is_last = np.arange(len(pools)) == len(pools) - 1
        lead_columns = [
            pa.array(np.roll(values, -1), mask=is_last) for values in (starts, means)
        ]
        columns = [starts, ends, weights.astype(np.int64), totals, means, *lead_columns]
        yield pa.record_batch(
            columns, [field.split()[0] for field in POOL_SCHEMA.split(",")]
        )
