"""Streaming jobs for messages from face-recognition cameras."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    explode,
    flatten,
    format_string,
    lit,
    transform,
    try_variant_get,
    when,
    zeroifnull,
)

from tallymill.functions.generators import eval_once_drop_nulls, eval_once
from tallymill.functions.json import parse_json_object
from tallymill.functions.numbers import parse_bigint
from tallymill.functions.text import null_to_empty
from tallymill.functions.time import floor_to_interval, format_month_day
from tallymill.paths import Location
from tallymill.plans.lineage import cached, checkpoint
from tallymill.plans.parallelism import run_concurrently
from tallymill.sources.text_files import write_lines
from tallymill.streaming.job import StreamJob
from tallymill.streaming.outputs import (
    KeyedTable,
    appending,
    merge_keep_first,
    merge_by_sum,
    write_and_read,
)
from tallymill.streaming.positions import Consumer

log = logging.getLogger(__name__)

SIGHTING_KEYS = ("vid", "camera", "mmdd")
SIGHTING_SCHEMA = "vid string, camera string, mmdd string, sightings bigint"
FACE_SCHEMA = "sent_at timestamp_ntz, partition_no bigint, log_offset bigint, name string, age int"


def parse_captures(messages: DataFrame) -> DataFrame:
    """Parse capture messages, adding the columns ``camera``, ``mmdd`` (capture day) and ``faces``.

    Each element of ``faces`` is an array of candidate person IDs, or null. ``mmdd`` is null for malformed messages,
    where the payload is not a JSON object or the capture time is not in epoch seconds.
    """
    # Parse faces as variants and cast each separately, so one malformed face does not invalidate the others.
    payload_schema = "cameraId string, captureTime string, captureFaces array<variant>"
    capture = col("capture")
    epoch_seconds = parse_bigint(coalesce(capture["captureTime"], lit("0")), 10)
    faces = transform(
        capture["captureFaces"],
        lambda face: try_variant_get(face, "$.vids", "array<string>"),
    )
    return messages.withColumn(
        "capture", eval_once(parse_json_object(col("payload"), payload_schema))
    ).select(
        *messages.columns,
        null_to_empty(capture["cameraId"]).alias("camera"),
        when(capture.isNotNull(), format_month_day(epoch_seconds)).alias("mmdd"),
        faces.alias("faces"),
    )


def count_sightings(captures: DataFrame) -> DataFrame:
    """Count ``sightings`` per person (``vid``), ``camera`` and day, without deduplicating IDs."""
    return (
        captures.filter(col("mmdd").isNotNull())
        .select("camera", "mmdd", explode(flatten(array_compact("faces"))).alias("vid"))
        .filter(col("vid").isNotNull())
        .groupBy(*SIGHTING_KEYS)
        .agg(F.count("*").alias("sightings"))
    )


class CaptureCounts(Consumer):
    """Adds each batch's sighting counts to the ``totals`` table and writes them to ``counts`` and ``lines`` (text).

    Malformed messages are quarantined in ``malformed``.
    """

    def __post_init__(self):
        super().__post_init__()
        self._totals = KeyedTable(
            self.batches, "totals", SIGHTING_SCHEMA, merge_by_sum(*SIGHTING_KEYS)
        )

    def consume(self, messages: DataFrame, pending: Location) -> None:
        with cached(parse_captures(messages)) as captures:
            malformed = captures.filter(col("mmdd").isNull()).select(*messages.columns)
            run_concurrently(
                self.spark,
                [
                    partial(self._write_counts, captures, pending),
                    partial(_quarantine_malformed, malformed, pending),
                ],
            )

    def result(self) -> DataFrame:
        """Return the total sighting counts across all batches."""
        return self._totals.read()

    def _write_counts(self, captures: DataFrame, pending: Location) -> None:
        counts = write_and_read(count_sightings(captures), pending / "counts")
        line = format_string("did%s\t%s\t%s:%d", *SIGHTING_KEYS, "sightings")
        write_text = partial(write_lines, counts, line, pending / "lines")
        run_concurrently(
            self.spark, [write_text, partial(self._totals.upsert, counts, pending)]
        )


def _quarantine_malformed(malformed: DataFrame, pending: Location) -> None:
    if count := malformed.count():
        log.info("setting %d malformed capture messages aside", count)
        malformed.write.parquet(str(pending / "malformed"))


def parse_faces(messages: DataFrame) -> DataFrame:
    """Parse JSON object payloads into ``FACE_SCHEMA`` and drop the rest. ``age`` is 0 unless it is all digits."""
    face = col("face")
    return messages.withColumn(
        "face",
        eval_once_drop_nulls(
            parse_json_object(col("payload"), "name string, age string")
        ),
    ).select(
        "sent_at",
        "partition_no",
        "log_offset",
        face["name"].alias("name"),
        zeroifnull(parse_bigint(face["age"], 9)).cast("int").alias("age"),
    )


@dataclass
class FaceAlerts(StreamJob):
    """Appends all faces to the ``faces`` table and stores each window's first older than ``min_age`` in ``alerts``.

    A late-arriving face replaces its window's alert if its event time is earlier. The optional ``forward`` callback
    receives each batch of faces and its batch ID. The last batch may be redelivered after a failure;
    ``BatchAppender`` handles this idempotently.
    """

    min_age: int = 20
    window_seconds: int = 10
    forward: Callable[[DataFrame, str], None] | None = None

    def __post_init__(self):
        super().__post_init__()
        keep_earliest = merge_keep_first(
            ["window_start"], ["sent_at", "partition_no", "log_offset"]
        )
        self._alerts = KeyedTable(
            self.batches,
            "alerts",
            f"{FACE_SCHEMA}, window_start timestamp_ntz",
            keep_earliest,
        )
        self._faces = KeyedTable(self.batches, "faces", FACE_SCHEMA, appending)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_faces(stream)

    def process(self, batch: DataFrame, pending: Location) -> None:
        faces = checkpoint(batch)
        window_start = floor_to_interval(col("sent_at"), self.window_seconds)
        alerts = faces.filter(col("age") > self.min_age).withColumn(
            "window_start", window_start
        )
        upserts = [
            partial(self._faces.upsert, faces, pending),
            partial(self._alerts.upsert, alerts, pending),
        ]
        run_concurrently(self.spark, upserts)
        if self.forward:
            self.forward(faces, self.batches.next_id())

    def result(self) -> DataFrame:
        return self._alerts.read().select(
            "window_start", col("name").alias("person_name"), "age"
        )

    def faces(self) -> DataFrame:
        return self._faces.read()
