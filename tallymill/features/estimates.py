"""Monte Carlo estimation from sampled points."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, try_divide

SQUARE_AREA = 4


def estimate_circle_area(points_df: DataFrame, x: Column, y: Column) -> DataFrame:
    """Estimate the unit circle's area from points in [-1, 1]^2, as one row of ``points``, ``hits`` and ``area``."""
    point_count = count("*")
    hit_count = count_if(x * x + y * y < 1)
    return points_df.agg(
        point_count.alias("points"),
        hit_count.alias("hits"),
        try_divide(SQUARE_AREA * hit_count, point_count).alias("area"),
    )
