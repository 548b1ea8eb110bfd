"""Streaming jobs that maintain running vehicle counts and archive the passes reported by roadside devices."""

import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from tallymill.functions.generators import eval_once_drop_nulls, eval_once
from tallymill.functions.json import parse_json_object, variant_to_string
from tallymill.functions.text import empty_to_null, null_to_empty, decode_utf8
from tallymill.paths import Location
from tallymill.plans.lineage import cached
from tallymill.plans.parallelism import run_concurrently
from tallymill.sources.tables import SCHEMAS, table_path
from tallymill.streaming.job import StreamJob
from tallymill.streaming.outputs import KeyedTable, merge_by_sum
from tallymill.vehicles.plates import is_readable

TOTAL_SCHEMA = "device string, archived bigint, streamed bigint"
ARCHIVE_SCHEMA = f"{SCHEMAS['vehicle_passes']}, partition_no bigint, log_offset bigint, deliveries bigint"


def parse_passes(messages: DataFrame) -> DataFrame:
    """Parse ``hphm`` (plate) and ``puid`` (device) from JSON object payloads only. Numbers are read as strings."""
    fields = parse_json_object(col("payload"), "HPHM string, PUID string")
    return (
        messages.select(eval_once_drop_nulls(fields).alias("fields"))
        .select("fields.*")
        .toDF("hphm", "puid")
    )


@dataclass
class DeviceTotals(StreamJob):
    """Count passes with a readable plate per device in the ``totals`` table. A missing device is counted under ''.

    If an ``archive`` of historical passes is given, it seeds the counts on the job's first run.
    """

    archive: DataFrame | None = None

    def __post_init__(self):
        super().__post_init__()
        self._totals = KeyedTable(
            self.batches, "totals", TOTAL_SCHEMA, merge_by_sum("device")
        )

    def begin(self, staging_dir: Location) -> None:
        if self.archive is not None:
            self._totals.upsert(
                _device_increments(self.archive, archived=1, streamed=0), staging_dir
            )

    def process(self, batch: DataFrame, staging_dir: Location) -> None:
        self._totals.upsert(
            _device_increments(parse_passes(batch), archived=0, streamed=1), staging_dir
        )

    def result(self) -> DataFrame:
        return self._totals.read()


def _device_increments(passes: DataFrame, **increments: int) -> DataFrame:
    return passes.filter(is_readable(decode_utf8(col("hphm")))).select(
        null_to_empty(col("puid")).alias("device"),
        *[
            lit(increment).cast("bigint").alias(name)
            for name, increment in increments.items()
        ],
    )


def parse_records(messages: DataFrame) -> DataFrame:
    """Add ``clxxbh`` (record ID), ``hphm`` and ``puid``, each null unless the payload has it as a string or digits.

    ``clxxbh`` is also null if it is empty or the payload is not a single JSON object.
    """
    parsed = parse_json_object(
        col("payload"), "CLXXBH variant, HPHM variant, PUID variant"
    )
    fields = {
        name: variant_to_string(col("fields")[name.upper()])
        for name in ("clxxbh", "hphm", "puid")
    }
    records = (
        messages.withColumn("fields", eval_once(parsed))
        .withColumns(fields)
        .drop("fields")
    )
    return records.withColumn("clxxbh", empty_to_null(col("clxxbh")))


class PassArchive(StreamJob):
    """Upsert passes into the ``archive`` table, deduplicated by record ID, and write invalid messages to ``quarantine``.

    The earliest-sent of a record's ``deliveries`` is retained, however late it arrives.
    """

    def __post_init__(self):
        super().__post_init__()
        self._archive = KeyedTable(
            self.batches, "archive", ARCHIVE_SCHEMA, _deduplicate_passes
        )

    def process(self, batch: DataFrame, staging_dir: Location) -> None:
        with cached(parse_records(batch)) as records:
            rejected = records.filter(isnull("clxxbh")).select(batch.columns)
            passes = records.filter(isnotnull("clxxbh")).select(
                "clxxbh",
                col("hphm").cast("binary"),
                "puid",
                col("sent_at").alias("passed_at"),
                "partition_no",
                "log_offset",
                lit(1).cast("bigint").alias("deliveries"),
            )
            write_quarantine = partial(
                rejected.write.parquet, str(staging_dir / "quarantine")
            )
            run_concurrently(
                self.spark,
                [partial(self._archive.upsert, passes, staging_dir), write_quarantine],
            )

    def passes(self) -> DataFrame:
        """Return the archive in the ``vehicle_passes`` schema expected by the plate operators, plus ``deliveries``."""
        return self._archive.read().select(
            "clxxbh", "hphm", "puid", "passed_at", "deliveries"
        )

    def snapshot(self) -> Location:
        """Return a data directory for the plate jobs, with the archive as of the latest batch as ``vehicle_passes``."""
        latest_batch_dir = self.batches.published[-1]
        if not (latest_batch_dir / "tables").exists():
            staging_dir = latest_batch_dir / f"tables-draft-{uuid.uuid4().hex}"
            self.passes().write.parquet(table_path(staging_dir, "vehicle_passes"))
            staging_dir.move_to(latest_batch_dir / "tables")
        return latest_batch_dir / "tables"

    def result(self) -> DataFrame:
        return self.passes().withColumn("hphm", decode_utf8(col("hphm")))


def _deduplicate_passes(passes: DataFrame) -> DataFrame:
    earliest = F.min(
        struct("passed_at", "partition_no", "log_offset", "hphm", "puid")
    ).alias("first")
    deduplicated = passes.groupBy("clxxbh").agg(
        earliest, F.sum("deliveries").alias("deliveries")
    )
    return deduplicated.select("clxxbh", "first.*", "deliveries")
