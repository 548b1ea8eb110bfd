"""Streaming message sources with columns ``topic``, ``partition_no``, ``log_offset``, ``sent_at`` (UTC), ``payload``."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, unix_micros

from tallymill.functions.time import to_utc_ntz
from tallymill.paths import Location
from tallymill.plans.bounded import create_local_dataframe
from tallymill.sources.tables import SCHEMAS

MESSAGE_TABLE = "topic_messages"

# Kafka's sentinel value for a partition's earliest offset.
EARLIEST_OFFSET = -2


@dataclass(frozen=True)
class Subscription:
    """The topics and starting offsets of a consumer ``group``. Empty ``topics`` selects all topics of a stored log.

    ``positions`` maps (topic, partition) to the next offset to read. Other partitions start at the earliest offset.
    """

    topics: Sequence[str] = ()
    group: str | None = None
    positions: Mapping[tuple[str, int], int] = field(default_factory=dict)

    def select(self, messages: DataFrame) -> DataFrame:
        """Filter a batch or streaming DataFrame to the unconsumed messages of the subscribed topics."""
        if self.topics:
            messages = messages.filter(col("topic").isin(*self.topics))
        if not self.positions:
            return messages
        rows = [
            (*topic_partition, offset)
            for topic_partition, offset in self.positions.items()
        ]
        offsets = create_local_dataframe(
            messages.sparkSession,
            rows,
            "topic string, partition_no bigint, next_offset bigint",
        )
        is_unread = col("next_offset").isNull() | (
            col("log_offset") >= col("next_offset")
        )
        return (
            messages.join(broadcast(offsets), ["topic", "partition_no"], "left")
            .filter(is_unread)
            .drop("next_offset")
        )


def open_messages(
    spark: SparkSession,
    kind: str,
    address: str,
    subscription: Subscription,
    max_per_batch: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Open a message stream from ``kafka`` (brokers), ``files`` (a directory) or a ``socket`` (host:port).

    ``max_per_batch`` limits messages for Kafka and files for a directory. ``options`` are passed to the Kafka connector.
    """
    if kind == "kafka":
        return kafka_messages(spark, address, subscription, max_per_batch, options)
    if kind == "files":
        return subscription.select(
            file_stream(spark, address, SCHEMAS[MESSAGE_TABLE], max_per_batch)
        )
    if kind == "socket":
        return socket_messages(spark, address, subscription.topics[0])
    raise ValueError(f"unknown kind of source {kind!r}; use kafka, files or socket")


def kafka_messages(
    spark: SparkSession,
    brokers: str,
    subscription: Subscription,
    max_per_batch: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream messages from the subscribed Kafka topics. Requires Spark's Kafka connector on the classpath."""
    settings = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": ",".join(subscription.topics),
    }
    if subscription.group:
        settings["kafka.group.id"] = subscription.group
    if max_per_batch:
        settings["maxOffsetsPerTrigger"] = str(max_per_batch)
    settings |= {"startingOffsets": "earliest", **(options or {})}
    if subscription.positions:
        # The connector requires an offset for every partition, including those the group has never consumed.
        offsets = {
            topic: {
                partition: subscription.positions.get(
                    (topic, partition), EARLIEST_OFFSET
                )
                for partition in partitions
            }
            for topic, partitions in kafka_partitions(
                spark, subscription.topics, settings
            ).items()
        }
        settings["startingOffsets"] = json.dumps(offsets)
    return from_kafka_records(spark.readStream.load(format="kafka", **settings))


def kafka_partitions(
    spark: SparkSession, topics: Sequence[str], settings: Mapping[str, str]
) -> dict[str, list[int]]:
    """Fetch the partition IDs of each topic from the brokers."""
    kafka = spark._jvm.org.apache.kafka
    consumer_config = {
        key.removeprefix("kafka."): value
        for key, value in settings.items()
        if key.startswith("kafka.")
    }
    deserializer = kafka.common.serialization.ByteArrayDeserializer()
    consumer = kafka.clients.consumer.KafkaConsumer(
        consumer_config, deserializer, deserializer
    )
    try:
        return {
            topic: [info.partition() for info in consumer.partitionsFor(topic)]
            for topic in topics
        }
    finally:
        consumer.close()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("log_offset"),
        to_utc_ntz(col("timestamp")).alias("sent_at"),
        col("value").cast("string").alias("payload"),
    )


def socket_messages(spark: SparkSession, address: str, topic: str) -> DataFrame:
    """Stream lines from 'host:port' as messages. Sockets have no offsets and cannot replay data lost in a failure."""
    host, _, port = address.rpartition(":")
    lines = spark.readStream.load(
        format="socket", host=host, port=port, includeTimestamp="true"
    )
    metadata_cols = {
        "topic": lit(topic),
        "partition": lit(0),
        "offset": unix_micros("timestamp"),
    }
    return from_kafka_records(lines.withColumns(metadata_cols))


def file_stream(
    spark: SparkSession,
    folder: str | Location,
    schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``folder``, oldest first."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(str(folder))
