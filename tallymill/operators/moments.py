"""Means and covariances of a vector column, computed in a single pass.

These are the sufficient statistics for a linear model or a principal component analysis, and their size
depends only on the vector's dimension.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, lit, posexplode_outer

from tallymill.plans.bounded import collect_at_most

MAX_GROUPS = 100


@dataclass(frozen=True)
class Moments:
    """The row count, mean vector and population covariance matrix of a set of vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def empty(cls, dim: int) -> Moments:
        return cls(0, np.zeros(dim), np.zeros((dim, dim)))

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two sets of vectors."""
        if not self.count or not other.count:
            return self if self.count else other
        weight = other.count / (self.count + other.count)
        delta = other.mean - self.mean
        within = (1 - weight) * self.covariance + weight * other.covariance
        between = weight * (1 - weight) * np.outer(delta, delta)
        return Moments(
            self.count + other.count, self.mean + weight * delta, within + between
        )


def compute_moments(df: DataFrame, vector: Column, dim: int) -> Moments:
    """Compute the moments of ``vector`` over all rows."""
    return compute_moments_by_group(df, vector, dim, lit("all"))["all"]


def compute_moments_by_group(
    df: DataFrame, vector: Column, dim: int, group: Column
) -> dict[object, Moments]:
    """Compute moments by a low-cardinality ``group``, such as a train/test split. Missing groups get empty moments."""
    exploded = df.select(group.alias("group"), vector.alias("vector")).select(
        "*", posexplode_outer("vector").alias("position", "value")
    )
    summary = exploded.groupBy("group", "position").agg(
        F.count("*").alias("rows"),
        avg("value").alias("mean"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        array(*[covar_pop("value", col("vector")[i]) for i in range(dim)]).alias(
            "covariances"
        ),
    )
    group_stats = defaultdict(list)
    for row in collect_at_most(summary, MAX_GROUPS * dim, "rows of covariances"):
        group_stats[row.group].append(row)
    moments = {
        name: _build_moments(sorted(stats, key=lambda row: row.position))
        for name, stats in group_stats.items()
    }
    return defaultdict(lambda: Moments.empty(dim), moments)


def _build_moments(feature_stats: list[Row]) -> Moments:
    """Build moments from per-feature stats. Constant features get an exact mean and zero variance despite rounding."""
    varies = np.array([row.least != row.greatest for row in feature_stats])
    mean = np.where(
        varies,
        [row.mean for row in feature_stats],
        [row.least for row in feature_stats],
    )
    covariance = np.array([row.covariances for row in feature_stats]) * np.outer(
        varies, varies
    )
    return Moments(feature_stats[0].rows, mean, (covariance + covariance.T) / 2)
