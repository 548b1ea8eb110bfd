"""Arithmetic on vectors kept as ``array<double>``, which stays inside generated code."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    concat,
    exp,
    lit,
    size,
    split,
)


def literal_array(values: Iterable, element_type: str = "double") -> Column:
    """A constant array of numbers, built in one call to the JVM however long it is."""
    text = ",".join(str(value) for value in values)
    return (split(lit(text), ",") if text else array()).cast(f"array<{element_type}>")


def all_finite(vector: Column) -> Column:
    """True if no element is null, NaN or infinite; otherwise false or null, so it is meant for filters."""
    infinity = float("inf")
    # A failed search gives null instead of false when the array holds a null.
    no_nan_or_null = ~array_contains(vector, float("nan"))
    return (
        no_nan_or_null
        & (array_min(vector) > -infinity)
        & (array_max(vector) < infinity)
    )


def is_valid_vector(vector: Column, width: int) -> Column:
    """Filter condition for vectors of exactly ``width`` finite numbers."""
    return (size(vector) == width) & all_finite(vector)


def total(terms: Sequence[Column]) -> Column:
    """The sum of the terms, added pairwise so that long sums do not nest deeply."""
    if len(terms) <= 1:
        return terms[0] if terms else lit(0.0)
    middle = len(terms) // 2
    return total(terms[:middle]) + total(terms[middle:])


def array_sum(values: Column) -> Column:
    """The sum of an array of any length, in its order."""
    return aggregate(values, lit(0.0), lambda so_far, value: so_far + value)


def dot(vector: Column, weights: Iterable[float]) -> Column:
    """The dot product with constant weights."""
    return total([vector[i] * float(weight) for i, weight in enumerate(weights)])


def squared_distance(vector: Column, point: Iterable[float | Column]) -> Column:
    """The squared Euclidean distance to a point given coordinate by coordinate."""
    gaps = [vector[i] - coordinate for i, coordinate in enumerate(point)]
    return total([gap * gap for gap in gaps])


def append_bias(vector: Column) -> Column:
    """The vector followed by a constant 1."""
    return concat(vector, array(lit(1.0)))


def normalize_negative_zero(vector: Column, width: int) -> Column:
    """The vector with -0.0 turned into 0.0, for MLlib stages that would count them as two values."""
    return array(*[vector[i] + 0.0 for i in range(width)])


def sigmoid(margin: Column) -> Column:
    return 1.0 / (1.0 + exp(-margin))
