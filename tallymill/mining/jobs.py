"""Market basket analysis jobs. Every row counts as a basket, including empty and duplicate rows."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.mining.baskets import parse_baskets
from tallymill.mining.itemsets import (
    ITEMSET_SCHEMA,
    derive_rules,
    describe_itemsets,
    mine_itemsets,
)
from tallymill.mining.sequences import mine_sequences
from tallymill.plans.parallelism import repartition_small_input
from tallymill.plans.workspace import output_folder
from tallymill.sources.tables import read_table


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the itemsets that appear in at least 30% of baskets."""
    return describe_itemsets(
        mine_itemsets(_read_baskets(spark, data_dir), min_support=0.3)
    )


def association_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write itemsets with at least 20% support to ``itemsets`` and return their rules with at least 80% confidence."""
    itemsets_path = str(output_folder(spark, output_dir) / "itemsets")
    mine_itemsets(_read_baskets(spark, data_dir), min_support=0.2).write.parquet(
        itemsets_path
    )
    return derive_rules(
        spark.read.schema(ITEMSET_SCHEMA).parquet(itemsets_path), min_confidence=0.8
    )


def sequential_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequential patterns of up to five purchases that occur for at least 50% of shoppers."""
    return mine_sequences(
        _read_baskets(spark, data_dir), min_support=0.5, max_products=5
    )


def _read_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_baskets(
        repartition_small_input(read_table(spark, data_dir, "basket_lines"))
    )
