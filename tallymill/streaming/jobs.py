"""Entry points that run the streaming jobs over a replay of the stored tables.

Each returns the job's final stored output. Rerunning with the same ``output_dir`` resumes the previous run.
"""

import logging
import math
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.paths import Location
from tallymill.plans.bounded import create_local_dataframe
from tallymill.plans.parallelism import SPLIT_BYTES
from tallymill.plans.workspace import output_folder
from tallymill.recommend.interest import InterestModel
from tallymill.sources.tables import read_table, table_path
from tallymill.streaming import counts, faces
from tallymill.streaming.job import StreamJob
from tallymill.streaming.line_source import stream_lines
from tallymill.streaming.positions import MessageCopyJob
from tallymill.streaming.recommendations import RecommendationLists, RecommendationTable
from tallymill.streaming.replay import (
    MIN_REPLAY_BATCHES,
    OFFSET_ORDER,
    replay_messages,
    replay_table,
)
from tallymill.streaming.sources import Subscription
from tallymill.streaming.traffic import DeviceTotals, PassArchive

log = logging.getLogger(__name__)

Job = TypeVar("Job", bound=StreamJob)


def traffic_device_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a running count of vehicles with a readable plate per roadside device."""
    folder = output_folder(spark, output_dir)
    job = DeviceTotals(spark, folder)
    job.drain(_replay(spark, data_dir, folder, "traffic"))
    return job.result().select("device", col("streamed").alias("passes"))


def traffic_totals_with_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialise vehicle totals per device from the archive and update them from the stream."""
    folder = output_folder(spark, output_dir)
    job = DeviceTotals(
        spark, folder, archive=read_table(spark, data_dir, "vehicle_passes")
    )
    job.drain(_replay(spark, data_dir, folder, "traffic"))
    return job.result().withColumn("total", col("archived") + col("streamed"))


def traffic_archive_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest streamed vehicle passes into an archive without duplicates, quarantining invalid messages."""
    folder = output_folder(spark, output_dir)
    job = _run_with_restart(
        lambda: PassArchive(spark, folder), _replay(spark, data_dir, folder, "traffic")
    )
    log.info(
        "the plate jobs can read the archive from the data folder %s", job.snapshot()
    )
    return job.result()


def capture_daily_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count sightings per person, camera and day from the nested face-capture messages."""
    folder = output_folder(spark, output_dir)
    job = faces.CaptureCounts(spark, folder)
    job.drain(
        replay_messages(
            spark, data_dir, job.folder, job.subscription("capture"), OFFSET_ORDER
        )
    )
    return job.result()


def face_alert_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store all recognised faces and emit one alert per ten-second window containing a person older than 20."""
    return _run_face_alerts(spark, data_dir, output_dir).result()


def face_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return all recognised faces, one row per message, with unknown ages set to 0."""
    return _run_face_alerts(spark, data_dir, output_dir).faces()


def topic_offset_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consume all messages with one restart and return the committed offsets per topic and partition."""
    folder = output_folder(spark, output_dir)
    messages = replay_messages(spark, data_dir, folder, Subscription(), OFFSET_ORDER)
    return _run_with_restart(lambda: MessageCopyJob(spark, folder), messages).result()


def browse_recommend_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank similar goods for each click using the account's browsing history."""
    folder = output_folder(spark, output_dir)
    job = RecommendationLists(spark, folder, _load_interest_model(spark, data_dir))
    job.drain(_replay(spark, data_dir, folder, "user_trace"))
    return job.result()


def recommend_table_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each account's current recommendations into the serving table as new clicks arrive."""
    folder = output_folder(spark, output_dir)
    job = RecommendationTable(spark, folder, _load_interest_model(spark, data_dir))
    job.drain(_replay(spark, data_dir, folder, "user_trace"))
    return job.result()


def word_count_sliding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count lowercased words over a six-second window that slides every two seconds."""
    folder = output_folder(spark, output_dir)
    job = counts.SlidingWordCounts(spark, folder, seconds=2, window_seconds=6)
    job.drain(_replay(spark, data_dir, folder, "text"))
    return job.result()


def word_count_per_interval(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count words in two-second tumbling windows by running SQL on each batch."""
    folder = output_folder(spark, output_dir)
    job = counts.IntervalWordCounts(spark, folder, seconds=2)
    job.drain(_replay(spark, data_dir, folder, "text"))
    return job.result()


def word_count_stateful(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a running total per word, with 'hello' and 'world' initialised to 1."""
    folder = output_folder(spark, output_dir)
    initial_totals = create_local_dataframe(
        spark, [("hello", 1), ("world", 1)], counts.TOTAL_SCHEMA
    )
    job = counts.RunningWordTotals(spark, folder, initial_totals)
    job.drain(_replay(spark, data_dir, folder, "text"))
    return job.result()


def word_count_recoverable(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return word counts per second from a durable ``log`` that the job resumes after a restart."""
    folder = output_folder(spark, output_dir)
    job = _run_with_restart(
        lambda: counts.IntervalWordCounts(
            spark, folder / "log", seconds=1, recovery_folder=folder / "recovery"
        ),
        _replay(spark, data_dir, folder, "text"),
    )
    return job.result().withColumnRenamed("interval_start", "second_start")


def word_count_custom_source(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count words in all documents, streamed line by line from the custom reconnecting data source."""
    folder = output_folder(spark, output_dir)
    documents_path = Location(spark, table_path(data_dir, "documents"))
    num_tasks = spark.sparkContext.defaultParallelism
    bytes_per_task = min(
        SPLIT_BYTES,
        math.ceil(max(documents_path.size(), 1) / (MIN_REPLAY_BATCHES * num_tasks)),
    )
    job = counts.LineWordCounts(spark, folder)
    job.drain(
        stream_lines(
            spark,
            documents_path,
            "text",
            job.recovery_folder / "offers",
            bytes_per_task,
            num_tasks,
        )
    )
    return job.result()


def message_count_per_interval(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count messages across all topics in two-second tumbling windows of event time."""
    folder = output_folder(spark, output_dir)
    job = counts.MessageCounts(spark, folder, seconds=2)
    job.drain(_replay(spark, data_dir, folder))
    return job.result()


def queued_remainder_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream events one queued batch at a time and count them by event ID modulo 10."""
    folder = output_folder(spark, output_dir)
    job = counts.RemainderCounts(spark, folder)
    job.drain(
        replay_table(spark, data_dir, "events", folder).select(
            col("event_id").alias("number")
        )
    )
    return job.result()


def _replay(
    spark: SparkSession, data_dir: str, folder: Location, *topics: str
) -> DataFrame:
    return replay_messages(spark, data_dir, folder, Subscription(topics))


def _run_with_restart(job_factory: Callable[[], Job], stream: DataFrame) -> Job:
    """Stop after one batch, then finish with a new job instance that recovers from persisted state alone."""
    job_factory().drain(stream, max_batches=1)
    restarted_job = job_factory()
    restarted_job.drain(stream)
    return restarted_job


def _run_face_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> faces.FaceAlerts:
    folder = output_folder(spark, output_dir)
    job = faces.FaceAlerts(spark, folder)
    job.drain(_replay(spark, data_dir, folder, "face"))
    return job


def _load_interest_model(spark: SparkSession, data_dir: str) -> InterestModel:
    return InterestModel.of_newest(
        *(
            read_table(spark, data_dir, name)
            for name in ("goods_similarity", "user_traces")
        )
    )
