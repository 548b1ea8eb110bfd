"""Basket parsing and minimum support thresholds."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_remove, split

from tallymill.functions.generators import eval_once

MIN_BASKETS_PER_TASK = 3_000
MAX_BASKETS_PER_TASK = 2_000_000


def parse_baskets(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with its distinct space-separated ``products``. An empty line yields an empty basket."""
    products = array_distinct(array_remove(split("line", " "), ""))
    return lines.withColumn("products", eval_once(products)).drop("line")


def min_support_count(min_support: float, total: int) -> int:
    """Convert the fraction ``min_support`` of ``total`` to an absolute count, rounded up and at least 1.

    Uses exact arithmetic, because floating-point error could push a whole-number result up to the next count.
    """
    if not 0 < min_support <= 1:
        raise ValueError(
            f"the minimum support must be above 0 and at most 1, got {min_support}"
        )
    return max(1, math.ceil(Fraction(str(min_support)) * total))
