"""Streaming counts of words, messages and numbers."""

import logging
from abc import abstractmethod
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, when, zeroifnull
from pyspark.sql.types import StructType

from tallymill.functions.text import unicode_lower
from tallymill.functions.time import (
    from_epoch_seconds,
    to_epoch_seconds,
    floor_to_interval,
)
from tallymill.operators.joins import LookupTable
from tallymill.paths import Location
from tallymill.plans.bounded import create_local_dataframe
from tallymill.plans.parallelism import file_count, run_concurrently, tasks_for
from tallymill.streaming.job import StreamJob
from tallymill.streaming.outputs import KeyedTable, merge_by_sum, write_and_read
from tallymill.text.words import count_words, split_words

log = logging.getLogger(__name__)

TOTAL_SCHEMA = "word string, total bigint"

# A slide interval is identified by its start time in epoch seconds.
SLIDE_SCHEMA = "slide bigint, word string, occurrences bigint"

# A span is a time bucket this many windows long. Partitioning by span reduces skew from frequent words, at the cost
# of shuffling the slides on a span boundary twice.
WINDOWS_PER_SPAN = 16
MIN_WINDOWS_PER_TASK = 25_000
MAX_WINDOWS_PER_TASK = 250_000


class CountLog(StreamJob):
    """Base job that appends each batch's counts to the ``counts`` log and adds them to the ``totals`` table."""

    # The key columns, followed by the count column.
    schema: str

    def __post_init__(self):
        super().__post_init__()
        self._keys = StructType.fromDDL(self.schema).names[:-1]
        self._totals = KeyedTable(
            self.batches, "totals", self.schema, merge_by_sum(*self._keys)
        )

    @abstractmethod
    def count(self, batch: DataFrame) -> DataFrame:
        """Return the counts for one batch, matching ``schema``."""

    def process(self, batch: DataFrame, staging_dir: Location) -> None:
        self._totals.upsert(
            write_and_read(self.count(batch), staging_dir / "counts"), staging_dir
        )

    def result(self) -> DataFrame:
        """Return the counts aggregated across all batches."""
        return self._totals.read()


class LineWordCounts(CountLog):
    """Counts words in a stream of ``line`` rows."""

    schema = "word string, occurrences bigint"

    def count(self, batch: DataFrame) -> DataFrame:
        return count_words(batch)


class RemainderCounts(CountLog):
    """Counts a stream of ``number`` rows by ``number % 10``. The remainder has the sign of the number."""

    schema = "remainder int, occurrences bigint"

    def count(self, batch: DataFrame) -> DataFrame:
        remainder = (col("number") % 10).cast("int").alias("remainder")
        return batch.groupBy(remainder).agg(F.count("*").alias("occurrences"))


@dataclass
class _TimedCounts(CountLog):
    seconds: int

    def __post_init__(self):
        if self.seconds < 1:
            raise ValueError(
                f"an interval lasts at least one second, got {self.seconds}"
            )
        super().__post_init__()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            floor_to_interval(col("sent_at"), self.seconds).alias("interval_start"),
            "payload",
        )


class MessageCounts(_TimedCounts):
    """Counts messages per tumbling window of ``seconds``, regardless of payload."""

    schema = "interval_start timestamp_ntz, messages bigint"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return super().prepare(stream).drop("payload")

    def count(self, batch: DataFrame) -> DataFrame:
        return batch.groupBy("interval_start").agg(F.count("*").alias("messages"))

    def process(self, batch: DataFrame, staging_dir: Location) -> None:
        _, num_messages = run_concurrently(
            self.spark, [partial(super().process, batch, staging_dir), batch.count]
        )
        log.info("received %d messages", num_messages)


class IntervalWordCounts(_TimedCounts):
    """Counts words per tumbling window of ``seconds``.

    Subclasses can override ``statement`` to run a different query against the batch's ``words`` temp view.
    """

    schema = "interval_start timestamp_ntz, word string, occurrences bigint"
    statement = "SELECT interval_start, word, count(*) AS occurrences FROM words GROUP BY interval_start, word"

    def count(self, batch: DataFrame) -> DataFrame:
        split_words(batch, "payload").createOrReplaceTempView("words")
        return batch.sparkSession.sql(self.statement)


@dataclass
class SlidingWordCounts(_TimedCounts):
    """Counts lowercased words over windows of ``window_seconds`` that slide every ``seconds``.

    Each batch writes to ``counts`` the cumulative count of every (window, word) it updates, so later records supersede
    earlier ones. Words are counted, shuffled and stored once per slide interval, in the ``slides`` table. Window counts
    are aggregated from the slides after the last shuffle, per word and *span* (time bucket).
    """

    window_seconds: int

    schema = "window_start timestamp_ntz, word string, occurrences bigint"

    def __post_init__(self):
        if (
            not 0 < self.seconds <= self.window_seconds
            or self.window_seconds % self.seconds
        ):
            raise ValueError("the window must be a positive multiple of the slide")
        super().__post_init__()
        self._slides = KeyedTable(
            self.batches, "slides", SLIDE_SCHEMA, merge_by_sum("slide", "word")
        )
        # Two slides share a window if they start at most this many seconds apart.
        self._reach = self.window_seconds - self.seconds

    def count(self, batch: DataFrame) -> DataFrame:
        """Return the per-slide counts for one batch, matching ``SLIDE_SCHEMA``."""
        slide = to_epoch_seconds(col("interval_start"))
        line = unicode_lower(col("payload"))
        words = split_words(batch.select(slide.alias("slide"), line.alias("line")))
        return words.groupBy("slide", "word").agg(F.count("*").alias("occurrences"))

    def process(self, batch: DataFrame, staging_dir: Location) -> None:
        delta = LookupTable(
            self._in_spans(self.count(batch)), ["span", "word"], earliest=F.min("slide")
        )
        deduplicated = delta.rows.filter(~col("is_copy")).drop("is_copy", "span")
        upsert_slides = partial(self._slides.upsert, deduplicated, staging_dir)
        run_concurrently(
            self.spark, [partial(self._emit, delta, staging_dir), upsert_slides]
        )

    def result(self) -> DataFrame:
        """Return the window counts aggregated across all batches."""
        windows = self._windows(
            self._in_spans(self._slides.read()), self._slides.unmerged().count()
        )
        return self._with_totals(windows, self._totals.unmerged())

    def _emit(self, delta: LookupTable, staging_dir: Location) -> None:
        # The lower time bound lets the scans skip files that only contain older windows.
        min_start = lit((delta.measured["earliest"] or 0) - self._reach)
        totals = self._totals.unmerged().filter(
            col("window_start") >= from_epoch_seconds(min_start)
        )
        recent = self._in_spans(
            self._slides.unmerged().filter(col("slide") >= min_start)
        )
        # Semi-join only if the delta can be broadcast; a shuffle join would move more rows than it saves.
        recent = delta.join_to(recent, "left_semi") if delta.is_small else recent
        slides = delta.rows.withColumn("new", lit(1)).unionByName(
            recent.withColumn("new", lit(0))
        )
        windows = self._with_totals(
            self._windows(slides, delta.count + recent.count()), totals
        )
        windows.filter(col("new") > 0).drop("new").write.parquet(
            str(staging_dir / "counts")
        )

    def _in_spans(self, slides: DataFrame) -> DataFrame:
        """Add each slide's ``span``, replicating the slide to the previous span if one of its windows starts there."""
        on_boundary = self._span_at(col("slide") - self._reach) < self._span_at(
            col("slide")
        )
        copy_flags = when(on_boundary, lit([False, True])).otherwise(lit([False]))
        return slides.withColumn("is_copy", explode(copy_flags)).withColumn(
            "span", self._span()
        )

    def _windows(self, slides: DataFrame, num_rows: int) -> DataFrame:
        """Sum the counts from ``_in_spans`` by ``window_start`` and word. ``num_rows`` is the estimated input size."""
        offsets = list(range(0, self.window_seconds, self.seconds))
        num_partitions = tasks_for(
            self.spark,
            num_rows * len(offsets),
            MIN_WINDOWS_PER_TASK,
            MAX_WINDOWS_PER_TASK,
        )
        window_start = col("slide") - col("earlier")
        exploded = (
            # Repartition explicitly because AQE cannot account for the explode after the shuffle.
            slides.repartition(num_partitions, self._span(), "word")
            # Recompute the span to avoid shuffling the column.
            .withColumn("span", self._span())
            .withColumn("earlier", explode(lit(offsets)))
            .filter(self._span_at(window_start).eqNullSafe(col("span")))
            .withColumn("window_start", from_epoch_seconds(window_start))
            .drop("slide", "is_copy", "earlier")
        )
        return merge_by_sum("span", *self._keys)(exploded).drop("span")

    def _with_totals(self, windows: DataFrame, totals: DataFrame) -> DataFrame:
        """Merge in any legacy per-window counts.

        Output directories that predate the ``slides`` table store their earliest batches in ``totals``.
        """
        if not file_count(totals):
            return windows
        return merge_by_sum(*self._keys)(
            windows.unionByName(totals, allowMissingColumns=True)
        )

    def _span(self) -> Column:
        return self._span_at(col("slide")) - col("is_copy").cast("int")

    def _span_at(self, epoch_seconds: Column) -> Column:
        return floor(epoch_seconds / (WINDOWS_PER_SPAN * self.window_seconds))


@dataclass
class RunningWordTotals(StreamJob):
    """Keeps a non-expiring running count per word in Spark's state store and adds it to ``initial`` (word, total).

    Each batch writes the updated totals of its words to ``updates`` and upserts them into the ``totals`` table. The
    initial counts are emitted on the first run; any passed on a restart are ignored.
    """

    initial: DataFrame | None = None

    output_mode = "update"

    def __post_init__(self):
        super().__post_init__()
        self._totals = KeyedTable(
            self.batches, "totals", TOTAL_SCHEMA, _get_latest_totals
        )

    def begin(self, staging_dir: Location) -> None:
        initial = (
            create_local_dataframe(self.spark, [], TOTAL_SCHEMA)
            if self.initial is None
            else self.initial
        )
        self._emit(
            merge_by_sum("word")(initial.select("word", col("total").cast("bigint"))),
            staging_dir,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return count_words(stream.select(col("payload").alias("line")))

    def process(self, batch: DataFrame, staging_dir: Location) -> None:
        initial = self.batches.read_folders(
            [self.batches.published[0] / "updates"], TOTAL_SCHEMA
        )
        total = col("occurrences") + zeroifnull("total")
        self._emit(
            batch.join(initial, "word", "left").select("word", total.alias("total")),
            staging_dir,
        )

    def result(self) -> DataFrame:
        return self._totals.read()

    def _emit(self, totals: DataFrame, staging_dir: Location) -> None:
        self._totals.upsert(
            write_and_read(totals, staging_dir / "updates"), staging_dir
        )


def _get_latest_totals(totals: DataFrame) -> DataFrame:
    """Return the latest total for each word. Totals only increase, so the latest is the maximum."""
    return totals.groupBy("word").agg(F.max("total").alias("total"))
