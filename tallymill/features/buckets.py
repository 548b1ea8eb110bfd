"""Binarization and bucketing of continuous features."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit


def binarize(value: Column, threshold: float) -> Column:
    """Return 1 if the value exceeds the threshold, otherwise 0."""
    return (value > threshold).cast("int")


def bucketize(value: Column, boundaries: Iterable[float]) -> Column:
    """Return the bucket index: the number of distinct boundaries at or below the value. Lower bounds are inclusive."""
    return sum(
        ((value >= boundary).cast("int") for boundary in sorted(set(boundaries))),
        lit(0),
    )


def compute_quantile_boundaries(
    df: DataFrame, column: str, num_buckets: int, relative_error: float = 0.001
) -> list[float]:
    """Return ``num_buckets - 1`` boundaries for roughly equal-frequency buckets, or an empty list for empty input.

    A mergeable sketch approximates the quantiles in a single pass, each within ``relative_error`` of its exact rank.
    """
    return df.approxQuantile(
        column, [i / num_buckets for i in range(1, num_buckets)], relative_error
    )
