"""Reports on the archive of vehicle passes."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.tables import StoredTable, read_table
from tallymill.vehicles import plates


def plate_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent licence plates."""
    return plates.most_frequent_plates(read_table(spark, data_dir, "vehicle_passes"))


def plate_sorted_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pass counts for the first ten plates, ordered by first part descending and second part ascending."""
    return plates.first_plates_by_parts(read_table(spark, data_dir, "vehicle_passes"))


def valid_plate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passes per plate, excluding the placeholders for unreadable plates."""
    return plates.count_readable_plates(
        StoredTable(data_dir, "vehicle_passes").scan(spark, ["hphm"])
    )


def strict_plate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passes per plate, excluding both complete and truncated placeholders."""
    return plates.count_plates_without_fragments(
        read_table(spark, data_dir, "vehicle_passes")
    )


def vehicle_table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the archive as the temporary view ``vehicle_passes`` and return ten of its records."""
    read_table(spark, data_dir, "vehicle_passes").createOrReplaceTempView(
        "vehicle_passes"
    )
    return plates.preview_table(spark, "vehicle_passes")


def device_daily_top_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent readable plates per device and day."""
    return plates.daily_top_plates(read_table(spark, data_dir, "vehicle_passes"))


def device_distinct_plates_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pass count and approximate distinct vehicle count per device and day."""
    return plates.daily_traffic(read_table(spark, data_dir, "vehicle_passes"))
