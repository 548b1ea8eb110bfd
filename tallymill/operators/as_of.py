"""As-of (point-in-time) joins against versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, struct, xxhash64

from tallymill.operators.joins import LookupTable
from tallymill.operators.ordering import with_running_totals


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Left-join each row to the latest version with the same ``keys`` at or before the row's ``time_col``.

    The version columns are null if there is no match. Null times sort first, and ``ties`` breaks ties between
    versions with the same time. Both tables are sorted together and the versions numbered with a running count,
    so a key may span any number of partitions and a row never joins to more than one version.
    """
    value_cols = [name for name in versions.columns if name not in (*keys, time_col)]
    tagged_versions = versions.select(
        *keys,
        time_col,
        lit(1).alias("_is_version"),
        struct(*value_cols).alias("_version")
    )
    combined = df.withColumn("_is_version", lit(0)).unionByName(
        tagged_versions, allowMissingColumns=True
    )
    order = [
        *keys,
        time_col,
        desc("_is_version"),
        *[col("_version")[name] for name in ties],
        xxhash64(*df.columns),
    ]
    numbered, _ = with_running_totals(combined, order, {"_version_no": "_is_version"})
    lookup_df = numbered.filter(col("_is_version") == 1).select(
        *keys, "_version_no", "_version.*"
    )
    probe_df = numbered.filter(col("_is_version") == 0)
    return (
        LookupTable(lookup_df, [*keys, "_version_no"])
        .join_to(probe_df, "left")
        .select(*df.columns, *value_cols)
    )
