"""Readers for the typed inputs that several groups of jobs load from a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.functions.vectors import is_valid_vector
from tallymill.ingest.points import (
    DENSE_LAYOUTS,
    parse_dense_points,
    parse_sparse_points,
)
from tallymill.ingest.ratings import parse_ratings
from tallymill.plans.parallelism import repartition_small_input
from tallymill.sources.tables import read_table

FEATURE_COUNT = 10
TRAINING_BYTES_PER_TASK = 1 << 20


def read_lines_by_layout(
    spark: SparkSession, data_dir: str, table_name: str, layout: str
) -> DataFrame:
    """Read ``line_no`` and ``line`` for one file layout from a table that contains several."""
    return repartition_small_input(
        read_table(spark, data_dir, table_name)
        .filter(col("layout") == layout)
        .drop("layout")
    )


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid ratings, including duplicates."""
    return parse_ratings(
        repartition_small_input(read_table(spark, data_dir, "rating_lines"))
    )


def read_dense_points(spark: SparkSession, data_dir: str, layout: str) -> DataFrame:
    """Read the valid points in the given dense layout."""
    return parse_dense_points(
        read_lines_by_layout(spark, data_dir, "point_lines", layout),
        DENSE_LAYOUTS[layout],
    )


def read_sparse_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid points in the sparse layout."""
    return parse_sparse_points(
        read_lines_by_layout(spark, data_dir, "point_lines", "sparse")
    )


def read_complete_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled points whose ``features`` contain exactly ``FEATURE_COUNT`` finite numbers."""
    return read_table(spark, data_dir, "labeled_points").filter(
        is_valid_vector(col("features"), FEATURE_COUNT)
    )


def read_training_points(
    spark: SparkSession, data_dir: str, label_filter: Column
) -> DataFrame:
    """Read the complete points matching ``label_filter``, repartitioned across cores for iterative training."""
    return repartition_small_input(
        read_complete_points(spark, data_dir).filter(label_filter),
        TRAINING_BYTES_PER_TASK,
        store=True,
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and ``text`` for documents with non-null text."""
    return repartition_small_input(
        read_table(spark, data_dir, "documents").filter(col("text").isNotNull())
    )
