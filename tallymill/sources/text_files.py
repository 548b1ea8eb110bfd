"""Reading and writing plain text files, one row per line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from tallymill.operators.ordering import with_row_number
from tallymill.paths import Location


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob into a ``line`` column. Row order is not guaranteed."""
    return spark.read.text(path).select(col("value").alias("line"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` with a 0-based ``line_no``, assigned by file name and position in the file."""
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line"),
    )
    numbered, _ = with_row_number(lines, ["file", "block", "position"], "line_no")
    return numbered.select("line_no", "line")


def write_lines(rows: DataFrame, line: Column, path: str | Location) -> None:
    """Write one line per row to a new directory. Sort order is preserved when the files are read in name order."""
    rows.select(line).write.text(str(path))
