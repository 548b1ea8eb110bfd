"""Generators that keep the optimiser from evaluating a costly expression more than once.

A filter on a computed column is pushed below the projection by copying the expression into it, so a JSON or
regex parse would run once per mention. Nothing is pushed through a generator.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, explode


def eval_once(expr: Column) -> Column:
    """Select ``expr``, evaluated exactly once per row."""
    return explode(array(expr))


def eval_once_drop_nulls(expr: Column) -> Column:
    """Select ``expr``, evaluated exactly once per row, and drop the rows where it is null."""
    return explode(array_compact(array(expr)))
