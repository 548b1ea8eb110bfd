"""Sampling and set difference over rows that may have many duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tallymill.functions.sampling import DEFAULT_SEED, is_sampled
from tallymill.operators.joins import LookupTable


def mark_sample_and_rest(
    df: DataFrame,
    id_col: str,
    compare_cols: Sequence[str],
    share: float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Flag each ID with ``in_sample`` (a deterministic Bernoulli sample) and ``in_rest`` (matches no sampled row).

    Excluding duplicates of sampled rows from the remainder keeps training rows from leaking into a test set.
    Rows are compared as a struct of ``compare_cols``, in which null equals null and NaN equals NaN.
    """
    flagged = df.select(
        id_col,
        struct(*compare_cols).alias("content"),
        is_sampled(id_col, share, seed).alias("in_sample"),
    )
    sampled = (
        flagged.filter("in_sample")
        .select("content")
        .distinct()
        .withColumn("taken", lit(True))
    )
    joined = LookupTable(sampled, ["content"]).join_to(flagged, "left")
    return joined.select(id_col, "in_sample", col("taken").isNull().alias("in_rest"))
