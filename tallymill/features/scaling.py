"""Persistable scalers and projections, fitted in a single pass over a ``features`` column."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, stddev_samp

from tallymill.functions.vectors import dot
from tallymill.operators.moments import Moments
from tallymill.sources.models import JsonModel


@dataclass(frozen=True)
class StandardScaling(JsonModel):
    """Divides each feature by its sample standard deviation, without centring. Constant features become 0."""

    deviations: list[float]

    @classmethod
    def fit(cls, rows: DataFrame, width: int) -> StandardScaling:
        mins, maxs, stddevs = _aggregate_per_feature(
            rows, width, F.min, F.max, stddev_samp
        )
        return cls(
            [
                0.0 if low == high else stddev
                for low, high, stddev in zip(mins, maxs, stddevs)
            ]
        )

    def apply(self, vector: Column) -> Column:
        return array(
            *[
                vector[i] / stddev if stddev else lit(0.0)
                for i, stddev in enumerate(self.deviations)
            ]
        )


@dataclass(frozen=True)
class RangeScaling(JsonModel):
    """Min-max scaler that maps each feature's fitted range to [0, 1]. Constant features become 0.5."""

    least: list[float]
    greatest: list[float]

    @classmethod
    def fit(cls, rows: DataFrame, width: int) -> RangeScaling:
        return cls(*_aggregate_per_feature(rows, width, F.min, F.max))

    def apply(self, vector: Column) -> Column:
        ranges = enumerate(zip(self.least, self.greatest))
        return array(
            *[
                lit(0.5) if low == high else (vector[i] - low) / (high - low)
                for i, (low, high) in ranges
            ]
        )


@dataclass(frozen=True)
class PrincipalComponents(JsonModel):
    """PCA model with unit-length components, ordered by descending variance.

    Each component's sign is chosen so that its largest-magnitude coordinate is positive.
    """

    components: list[list[float]]
    variances: list[float]

    @classmethod
    def fit(cls, moments: Moments, count: int) -> PrincipalComponents:
        sample_covariance = (
            moments.covariance * moments.count / max(moments.count - 1, 1)
        )
        eigenvalues, eigenvectors = np.linalg.eigh(sample_covariance)
        top_components = eigenvectors.T[::-1][:count]
        signs = np.sign(
            [component[np.abs(component).argmax()] for component in top_components]
        )
        return cls(
            (top_components * signs[:, None]).tolist(),
            eigenvalues[::-1][:count].tolist(),
        )

    def apply(self, vector: Column) -> Column:
        """Project the vector onto the components without centring it."""
        return array(*[dot(vector, component) for component in self.components])


def _aggregate_per_feature(rows: DataFrame, width: int, *agg_funcs) -> Row:
    """Return a row with one list of per-feature results for each aggregate function."""
    feature_cols = [F.col("features")[i] for i in range(width)]
    return rows.agg(
        *[array(*[agg_func(col) for col in feature_cols]) for agg_func in agg_funcs]
    ).first()
