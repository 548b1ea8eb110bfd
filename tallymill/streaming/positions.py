"""Consumers that commit their offsets per consumer group, topic and partition to one shared table.

The table is a directory with a ``group=<name>`` subdirectory for each group. A group writes its offsets and outputs
only to its own subdirectory, so groups can run in any order or concurrently.
"""

from abc import abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, zeroifnull

from tallymill.paths import Location
from tallymill.plans.bounded import collect_at_most, create_local_dataframe
from tallymill.plans.parallelism import run_concurrently
from tallymill.streaming.job import StreamJob
from tallymill.streaming.outputs import KeyedTable, PublishedBatches
from tallymill.streaming.sources import Subscription

MAX_TOPIC_PARTITIONS = 1_000_000
OFFSET_SCHEMA = (
    "consumer_group string, topic string, partition_no bigint, "
    "first_offset bigint, next_offset bigint, messages bigint, payload_bytes bigint"
)


@dataclass
class Consumer(StreamJob):
    """Resumes from its group's committed offsets in the table at ``folder`` and commits new ones with each batch.

    Offsets and outputs are published atomically, so the job resumes exactly where it stopped even if its Spark
    checkpoint is lost or it is pointed at another copy of the log. The source must deliver each partition in offset
    order, as Kafka does.
    """

    group: str = "default"

    outlives_checkpoint = True

    def __post_init__(self):
        group_dir = f"group={quote(self.group, safe='')}"
        self.folder = Location(self.spark, self.folder) / group_dir
        self.recovery_folder = (
            self.recovery_folder
            and Location(self.spark, self.recovery_folder) / group_dir
        )
        super().__post_init__()
        self.positions = _offset_table(self.batches)

    def seek(self, offsets: Mapping[tuple[str, int], int]) -> None:
        """Set starting offsets per topic and partition, e.g. from another system. The group must not have run yet."""
        if self.batches.published:
            raise ValueError(f"group {self.group!r} has begun already")
        rows = [
            (self.group, *topic_partition, None, offset, 0, 0)
            for topic_partition, offset in offsets.items()
        ]
        with self.batches.publishing(0) as pending:
            self.positions.upsert(
                create_local_dataframe(self.spark, rows, OFFSET_SCHEMA), pending
            )

    def subscription(self, *topics: str) -> Subscription:
        """Return a subscription that starts from this group's committed offsets."""
        offsets = self.positions.read().select("topic", "partition_no", "next_offset")
        rows = collect_at_most(offsets, MAX_TOPIC_PARTITIONS, "topic partitions")
        return Subscription(
            topics,
            self.group,
            {(topic, partition): offset for topic, partition, offset in rows},
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Filter out consumed messages: a stale checkpoint would start the source before the requested offsets.
        return self.subscription().select(stream)

    def process(self, batch: DataFrame, pending: Location) -> None:
        offsets = batch.select(
            lit(self.group).alias("consumer_group"),
            "topic",
            "partition_no",
            col("log_offset").alias("first_offset"),
            (col("log_offset") + 1).alias("next_offset"),
            lit(1).cast("bigint").alias("messages"),
            zeroifnull(octet_length("payload")).cast("bigint").alias("payload_bytes"),
        )
        run_concurrently(
            self.spark,
            [
                partial(self.consume, batch, pending),
                partial(self.positions.upsert, offsets, pending),
            ],
        )

    @abstractmethod
    def consume(self, messages: DataFrame, pending: Location) -> None:
        """Write the outputs for one batch of new messages under ``pending``."""


class MessageCopyJob(Consumer):
    """Copies every message to the ``messages`` output exactly once."""

    def consume(self, messages: DataFrame, pending: Location) -> None:
        messages.write.parquet(str(pending / "messages"))

    def result(self) -> DataFrame:
        """Return the committed offsets for each topic partition."""
        return self.positions.read().drop("consumer_group")


def read_offsets(spark: SparkSession, path: str | Location) -> DataFrame:
    """Read the committed offsets and the message and byte counts of all consumer groups."""
    group_dirs = Location(spark, path).children("group=")
    group_offsets = [
        _offset_table(PublishedBatches(spark, group_dir)).read()
        for group_dir in group_dirs
    ]
    return reduce(
        DataFrame.union, group_offsets, create_local_dataframe(spark, [], OFFSET_SCHEMA)
    )


def _offset_table(batches: PublishedBatches) -> KeyedTable:
    return KeyedTable(batches, "positions", OFFSET_SCHEMA, _merge_offsets)


def _merge_offsets(rows: DataFrame) -> DataFrame:
    aggregations = {
        "first_offset": F.min,
        "next_offset": F.max,
        "messages": F.sum,
        "payload_bytes": F.sum,
    }
    return rows.groupBy("consumer_group", "topic", "partition_no").agg(
        *[agg_func(name).alias(name) for name, agg_func in aggregations.items()]
    )
