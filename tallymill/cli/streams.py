"""Commands that run a streaming job on a live source."""

from collections.abc import Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tallymill.cli.options import parse_options
from tallymill.paths import Location
from tallymill.recommend.live import LiveInterest
from tallymill.sources.tables import BatchAppender, StoredTable
from tallymill.streaming import counts
from tallymill.streaming.faces import CaptureCounts, FaceAlerts
from tallymill.streaming.job import StreamJob
from tallymill.streaming.positions import Consumer, MessageCopyJob
from tallymill.streaming.recommendations import (
    PointInTimeRecommendations,
    RecommendationLists,
    RecommendationTable,
)
from tallymill.streaming.sources import Subscription, open_messages
from tallymill.streaming.traffic import DeviceTotals, PassArchive

JobName = Literal[
    "traffic",
    "archive-passes",
    "captures",
    "face-alerts",
    "deliver",
    "recommend-lists",
    "recommend-dated",
    "recommend-table",
    "interval-words",
    "sliding-words",
    "running-words",
    "message-counts",
]


def stream(
    spark: SparkSession,
    job: JobName,
    source: Literal["kafka", "files", "socket"],
    address: str,
    folder: str,
    topics: Sequence[str],
    *,
    group: str | None = None,
    recovery_folder: str | None = None,
    max_per_batch: int | None = None,
    source_options: Sequence[str] = (),
    every_seconds: float | None = None,
    seconds: int = 2,
    window_seconds: int = 6,
    data_dir: str | None = None,
    dictionary: Sequence[str] = (),
    histories: Sequence[str] = (),
    delay_days: float = 7,
    start_from: str | None = None,
    forward_to: Sequence[str] = (),
) -> DataFrame:
    """Run a streaming job, writing each group's output under FOLDER; a restart resumes where the job stopped.

    By default the job processes all available data and exits; with --every-seconds it runs until stopped. --group is
    also the Kafka consumer group, and --source-options takes KEY=VALUE pairs for Kafka. For 'captures' and 'deliver',
    FOLDER is the offset table shared by all groups. --seconds is the interval or slide duration of the counting jobs.
    --start-from loads initial state from Parquet: the pass archive for 'traffic', or (word, total) for 'running-words'.

    --dictionary, --histories and --forward-to each take STORE TABLE and any KEY=VALUE options. The recommendation jobs
    read the first two on every batch; they default to goods_similarity and user_traces in --data-dir.
    'recommend-dated' uses the history as of --delay-days before each click. 'face-alerts' appends its face records to
    the --forward-to table.
    """
    group_dir = Location(spark, folder) / (group or "default")
    job_kwargs = {
        "spark": spark,
        "folder": group_dir,
        "recovery_folder": recovery_folder,
    }
    consumer_kwargs = {**job_kwargs, "folder": folder, "group": group or "default"}
    initial_df = spark.read.parquet(start_from) if start_from else None
    forward_sink = (
        BatchAppender(_parse_stored_table("--forward-to", forward_to))
        if forward_to
        else None
    )

    def build_model() -> LiveInterest:
        return LiveInterest(
            _parse_stored_table(
                "--dictionary", dictionary or [data_dir, "goods_similarity"]
            ),
            _parse_stored_table("--histories", histories or [data_dir, "user_traces"]),
        )

    stream_job: StreamJob = {
        "traffic": lambda: DeviceTotals(archive=initial_df, **job_kwargs),
        "archive-passes": lambda: PassArchive(**job_kwargs),
        "captures": lambda: CaptureCounts(**consumer_kwargs),
        "face-alerts": lambda: FaceAlerts(forward=forward_sink, **job_kwargs),
        "deliver": lambda: MessageCopyJob(**consumer_kwargs),
        "recommend-lists": lambda: RecommendationLists(
            model=build_model(), **job_kwargs
        ),
        "recommend-dated": lambda: PointInTimeRecommendations(
            model=build_model(), delay=timedelta(delay_days), **job_kwargs
        ),
        "recommend-table": lambda: RecommendationTable(
            model=build_model(), **job_kwargs
        ),
        "interval-words": lambda: counts.IntervalWordCounts(
            seconds=seconds, **job_kwargs
        ),
        "sliding-words": lambda: counts.SlidingWordCounts(
            seconds=seconds, window_seconds=window_seconds, **job_kwargs
        ),
        "running-words": lambda: counts.RunningWordTotals(
            initial=initial_df, **job_kwargs
        ),
        "message-counts": lambda: counts.MessageCounts(seconds=seconds, **job_kwargs),
    }[job]()
    subscription = (
        stream_job.subscription(*topics)
        if isinstance(stream_job, Consumer)
        else Subscription(topics, group)
    )
    messages = open_messages(
        spark,
        source,
        address,
        subscription,
        max_per_batch,
        parse_options(source_options),
    )
    if every_seconds is None:
        stream_job.drain(messages)
    else:
        stream_job.start(messages, every_seconds).awaitTermination()
    return stream_job.result()


def _parse_stored_table(flag: str, values: Sequence[str | None]) -> StoredTable:
    if len(values) < 2 or not values[0]:
        raise SystemExit(f"{flag} needs a store and a table")
    store, table, *options = values
    return StoredTable(store, table, parse_options(options))
