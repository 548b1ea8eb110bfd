"""Indexing and one-hot encoding of categorical features."""

from __future__ import annotations

import re

from pyspark.ml.feature import RFormula, VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, col, concat, desc, lit, struct

from tallymill.functions.vectors import literal_array, normalize_negative_zero
from tallymill.operators.joins import LookupTable
from tallymill.operators.ordering import with_row_number

ORIGINAL_ROW = "original_row"


class CategoryIndex:
    """Zero-based index of a string column's distinct values, ordered by descending frequency, then by code point.

    Unlike MLlib's StringIndexer, it stores the mapping as a table, so cardinality is not limited by memory.
    """

    def __init__(self, mapping_df: DataFrame):
        self._by_value = LookupTable(mapping_df.select("value", "number"), ["value"])

    @classmethod
    def fit(cls, rows: DataFrame, column: str) -> CategoryIndex:
        counts = (
            rows.select(col(column).alias("value")).dropna().groupBy("value").count()
        )
        mapping_df, _ = with_row_number(counts, [desc("count"), "value"], "number")
        return cls(mapping_df)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryIndex:
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> None:
        self._by_value.rows.write.parquet(path)

    def __len__(self) -> int:
        return self._by_value.count

    def encode(self, rows: DataFrame, column: str, output_column: str) -> DataFrame:
        """Add the category index of ``column`` as ``output_column``; null and unseen values map to null."""
        encoded_df = self._by_value.view(
            [column], **{column: "value", output_column: "number"}
        ).join_to(rows, "left")
        return encoded_df.withColumn(output_column, col(output_column).cast("int"))

    def decode(self, rows: DataFrame, column: str, output_column: str) -> DataFrame:
        """Add the category value for the index in ``column`` as ``output_column``."""
        return self._by_value.view(
            [column], **{column: "number", output_column: "value"}
        ).join_to(rows, "left")


def encode_one_hot(index: Column, num_categories: int) -> Column:
    """One-hot encode a category index. The last category is encoded as all zeros, since the others imply it."""
    zero = lit(0.0)
    one_hot = concat(
        array_repeat(zero, index),
        array(lit(1.0)),
        array_repeat(zero, num_categories - 1 - index),
    )
    return F.slice(one_hot, 1, max(num_categories - 1, 0))


def apply_r_formula(df: DataFrame, formula: str) -> DataFrame:
    """Add ``label`` and ``features`` using an R formula such as 'y ~ country + hour'.

    String terms are one-hot encoded in descending frequency order with the last category dropped, and a string label
    is indexed in the same order. Both are encoded up front because MLlib would collect all values of a string column.
    """
    response, *terms = (
        quoted or plain for quoted, plain in re.findall(r"`([^`]+)`|([\w.]+)", formula)
    )
    string_columns = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and (name in (response, *terms) or "." in terms)
    ]
    encoded_df = df.withColumn(ORIGINAL_ROW, struct("*"))
    for name in string_columns:
        indexer = CategoryIndex.fit(df, name)
        index = col("_number")
        metadata = {"ml_attr": {"num_attrs": max(len(indexer) - 1, 0)}}
        value = (
            index
            if name == response
            else array_to_vector(encode_one_hot(index, len(indexer))).alias(
                name, metadata=metadata
            )
        )
        encoded_df = (
            indexer.encode(encoded_df, name, "_number")
            .withColumn(name, value)
            .select(encoded_df.columns)
        )
    transformed_df = (
        RFormula(formula=f"{formula} - {ORIGINAL_ROW}")
        .fit(encoded_df)
        .transform(encoded_df)
    )
    features = vector_to_array(col("features")).alias("features")
    return transformed_df.select(
        f"{ORIGINAL_ROW}.*", features, *["label"] * ("label" not in df.columns)
    )


def index_vector_categories(
    df: DataFrame, num_features: int, max_categories: int
) -> DataFrame:
    """Add ``categorical``, the positions of the low-cardinality ``features``, and the ``indexed`` vector.

    In ``indexed``, those features are replaced by category indices: zero maps to 0 if present, and the remaining values
    follow in ascending order.
    """
    if df.isEmpty():
        return df.withColumns(
            {"indexed": col("features"), "categorical": literal_array([], "int")}
        )
    vectors = df.withColumn(
        "_vector",
        array_to_vector(normalize_negative_zero(col("features"), num_features)),
    )
    model = VectorIndexer(
        inputCol="_vector", outputCol="indexed", maxCategories=max_categories
    ).fit(vectors)
    return (
        model.transform(vectors)
        .drop("_vector")
        .withColumn("indexed", vector_to_array(col("indexed")))
        .withColumn("categorical", literal_array(sorted(model.categoryMaps), "int"))
    )
