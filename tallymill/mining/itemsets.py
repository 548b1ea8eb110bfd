"""Frequent itemset mining and association rule generation."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    col,
    explode,
    size,
    sort_array,
    try_divide,
)

from tallymill.mining.baskets import (
    MAX_BASKETS_PER_TASK,
    MIN_BASKETS_PER_TASK,
    min_support_count,
)
from tallymill.plans.bounded import create_local_dataframe
from tallymill.plans.parallelism import tasks_for

ITEMSET_SCHEMA = "products array<string>, baskets bigint"


def mine_itemsets(baskets: DataFrame, min_support: float) -> DataFrame:
    """Return every itemset (as sorted ``products``) found in at least the fraction ``min_support`` of ``baskets``.

    FP-growth merges baskets into prefix trees before shuffling, so popular products and duplicate baskets are cheap.
    """
    spark = baskets.sparkSession
    num_baskets = baskets.count()
    min_count = min_support_count(min_support, num_baskets)
    if not num_baskets:
        return create_local_dataframe(spark, [], ITEMSET_SCHEMA)
    num_partitions = tasks_for(
        spark, num_baskets, MIN_BASKETS_PER_TASK, MAX_BASKETS_PER_TASK
    )
    # Subtract 0.5 so that FPGrowth's floating-point ceiling gives exactly min_count.
    fp_growth = FPGrowth(
        itemsCol="products",
        minSupport=(min_count - 0.5) / num_baskets,
        numPartitions=num_partitions,
    )
    itemsets = fp_growth.fit(baskets.select("products")).freqItemsets
    return itemsets.select(
        sort_array("items").alias("products"), col("freq").alias("baskets")
    )


def describe_itemsets(itemsets: DataFrame) -> DataFrame:
    """Format itemsets as space-separated ``products``, with ``set_size`` and ``baskets``."""
    return itemsets.select(
        array_join("products", " ").alias("products"),
        size("products").alias("set_size"),
        "baskets",
    )


def derive_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Derive single-consequent association rules from any table of support counts with one row per itemset.

    Returns ``antecedent`` (sorted, space-separated), ``consequent``, ``baskets`` (the full itemset's count) and
    ``confidence`` (that count divided by the antecedent's). Rules whose antecedent is not in the table are omitted.
    """
    support_df = itemsets.select(
        sort_array(array_distinct("products")).alias("products"), "baskets"
    )
    candidates_df = (
        support_df.filter(size("products") > 1)
        .withColumn("consequent", explode("products"))
        .withColumn("antecedent", array_remove("products", col("consequent")))
    )
    return (
        candidates_df.join(
            support_df.toDF("antecedent", "antecedent_baskets"), "antecedent"
        )
        .withColumn("confidence", try_divide("baskets", "antecedent_baskets"))
        .filter(col("confidence") >= min_confidence)
        .select(
            array_join("antecedent", " ").alias("antecedent"),
            "consequent",
            "baskets",
            "confidence",
        )
    )
