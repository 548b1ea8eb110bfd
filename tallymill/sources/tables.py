"""Input tables for the jobs, and access to tables in external stores."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallymill.operators.ordering import with_tile
from tallymill.paths import Location
from tallymill.plans.lineage import checkpoint

# The columns the jobs read from each table. Explicit schemas avoid schema inference from Parquet footers.
SCHEMAS = {
    "vehicle_passes": "clxxbh string, hphm binary, puid string, passed_at timestamp_ntz",
    "topic_messages": (
        "topic string, partition_no bigint, log_offset bigint, sent_at timestamp_ntz, payload string"
    ),
    "user_traces": "trace_id bigint, account_id bigint, goods_ids string, mtime string",
    "goods_similarity": "goods_id string, similar_goods string",
    "basket_lines": "basket_id bigint, shopper_id bigint, bought_at timestamp_ntz, line string",
    "rating_lines": "line_no bigint, line string",
    "access_lines": "line_no bigint, line string",
    "link_lines": "line_no bigint, line string",
    "people_lines": "line_no bigint, layout string, line string",
    "point_lines": "line_no bigint, layout string, line string",
    "labeled_points": (
        "point_id bigint, features array<double>, country string, hour_of_day double, mobile int, "
        "clicked int, grade int, amount double, lifetime double, ended int"
    ),
    "scored_cases": (
        "case_id bigint, outcome int, score double, true_class int, predicted_class int, "
        "true_value double, predicted_value double, true_tags array<int>, predicted_tags array<int>, "
        "relevant_items array<int>, ranked_items array<int>"
    ),
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, quality int",
    "events": "event_id bigint",
}


def table_path(data_dir: str | Location, name: str) -> str:
    """Return a table's path under ``data_dir``: a single Parquet file or a directory of them."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class StoredTable:
    """A table in a ``store``: ``catalog`` (the session catalog, such as Hive), a ``jdbc:`` URL, ``kudu://`` followed by
    the master addresses, or a data directory.

    JDBC and Kudu require their connector on the classpath. Use ``options`` for credentials and JDBC read
    partitioning.
    """

    store: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def scan(self, spark: SparkSession, columns: Sequence[str]) -> DataFrame:
        """Read the table's current contents, selecting only ``columns`` to allow column pruning."""
        if self.store == "catalog":
            spark.catalog.refreshTable(self.name)
            return spark.read.options(**self.options).table(self.name).select(*columns)
        return spark.read.load(**self._address()).select(*columns)

    def append(self, rows: DataFrame) -> None:
        """Append rows, creating the table if it does not exist. Each task writes its own partition in batches."""
        if self.store == "catalog":
            rows.write.saveAsTable(self.name, mode="append", **self.options)
        else:
            rows.write.save(mode="append", **self._address())

    def _address(self) -> dict[str, str]:
        if self.store.startswith("jdbc:"):
            source = {"format": "jdbc", "url": self.store, "dbtable": self.name}
        elif self.store.startswith("kudu://"):
            source = {
                "format": "kudu",
                "kudu.master": self.store.removeprefix("kudu://"),
                "kudu.table": self.name,
            }
        else:
            source = {"format": "parquet", "path": table_path(self.store, self.name)}
        return {**self.options, **source}


class BatchAppender:
    """Idempotent sink that appends micro-batches with their ``batch_id``. Replays skip rows already written."""

    def __init__(self, table: StoredTable):
        self._table, self._last_completed = table, None

    def __call__(self, rows: DataFrame, batch_id: str) -> None:
        rows = rows.withColumn("batch_id", lit(batch_id))
        previous_batch_id, self._last_completed = self._last_completed, None
        # The table can only contain rows from this batch after a start or a failure, so skip the read otherwise.
        if previous_batch_id in (None, batch_id):
            self._table.append(rows.limit(0))
            existing = self._table.scan(rows.sparkSession, rows.columns).filter(
                col("batch_id") == batch_id
            )
            rows = checkpoint(rows.exceptAll(existing.to(rows.schema.toNullable())))
        self._table.append(rows)
        self._last_completed = batch_id


def write_range_partitioned(
    rows: DataFrame, sort_cols: Sequence[str], num_ranges: int, path: str | Location
) -> None:
    """Write rows sorted by ``sort_cols`` to equal-sized partitions, numbered from ``range_no=1``.

    Each partition can contain multiple sorted files.
    """
    with_ranges = with_tile(rows, sort_cols, num_ranges, "range_no")
    with_ranges.sortWithinPartitions("range_no", *sort_cols).write.partitionBy(
        "range_no"
    ).parquet(str(path))
