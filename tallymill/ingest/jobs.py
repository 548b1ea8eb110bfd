"""Ingestion jobs for raw text tables, and the reports derived directly from them."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.functions.vectors import append_bias
from tallymill.ingest import access_log, people
from tallymill.ingest.inputs import (
    read_lines_by_layout,
    read_ratings,
    read_sparse_points,
)
from tallymill.ingest.points import parse_mixed_dense_points
from tallymill.operators.ordering import with_row_number_per_group
from tallymill.plans.parallelism import repartition_small_input
from tallymill.plans.workspace import output_folder
from tallymill.sources.tables import read_table

log = logging.getLogger(__name__)

TEENAGERS_SQL = """
    SELECT line_no, layout, age, concat('Name: ', coalesce(name, 'null')) AS caption
    FROM (
        SELECT line_no, 'text' AS layout, name, age FROM people_text
        UNION ALL
        SELECT line_no, 'json' AS layout, name, age FROM people_json
    )
    WHERE age BETWEEN 13 AND 19
"""

CITIES_SQL = """
    SELECT line_no, name AS person_name, address.city AS city,
           concat('Name: ', coalesce(name, 'null'), ', City: ', coalesce(address.city, 'null')) AS caption
    FROM people_json
"""


def access_log_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each access log line into typed fields, which are null for malformed lines."""
    return access_log.parse_access_log(
        repartition_small_input(read_table(spark, data_dir, "access_lines"))
    )


def access_log_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate access log hits and bytes by IP address, user and request."""
    return access_log.aggregate_requests(access_log_requests(spark, data_dir))


def people_teenagers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Query the ``people_text`` and ``people_json`` views for people aged 13 to 19.

    The parsed text lines are first written to the Parquet table ``people`` and queried from there.
    """
    people_df = people.parse_text_people(
        read_lines_by_layout(spark, data_dir, "people_lines", "text")
    )
    parquet_path = str(output_folder(spark, output_dir) / "people")
    people_df.write.parquet(parquet_path)
    spark.read.parquet(parquet_path).createOrReplaceTempView("people_text")
    _register_json_people_view(spark, data_dir)
    return spark.sql(TEENAGERS_SQL)


def people_json_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person in the ``people_json`` view with the city from their nested address."""
    _register_json_people_view(spark, data_dir)
    return spark.sql(CITIES_SQL)


def viewer_profiles_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pipe-delimited film viewer profiles into a typed table."""
    return people.parse_viewer_profiles(
        read_lines_by_layout(spark, data_dir, "people_lines", "pipe")
    )


def ratings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load film ratings from all three text formats into one typed table."""
    return read_ratings(spark, data_dir)


def sparse_points_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load labelled points in 'label index:value ...' format as dense feature vectors."""
    return read_sparse_points(spark, data_dir)


def dense_points_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load points from all dense layouts, append a bias term and number the rows per layout in file order."""
    points_df = parse_mixed_dense_points(
        repartition_small_input(read_table(spark, data_dir, "point_lines"))
    )
    numbered_df = with_row_number_per_group(
        points_df, ["layout"], ["line_no"], "row_no"
    )
    return numbered_df.select(
        "line_no",
        "layout",
        "row_no",
        "label",
        append_bias(col("features")).alias("features"),
    )


def _register_json_people_view(spark: SparkSession, data_dir: str) -> None:
    lines_df = read_lines_by_layout(spark, data_dir, "people_lines", "json")
    log.info("schema of the JSON people: %s", people.infer_json_schema(lines_df))
    people.parse_json_people(lines_df).createOrReplaceTempView("people_json")
