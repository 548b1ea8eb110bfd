"""Base class for streaming jobs: checkpointing, exactly-once outputs, stopping and restarting."""

import logging
import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill.paths import Location
from tallymill.plans.lineage import temporary_checkpoints
from tallymill.streaming.outputs import BatchFolders

log = logging.getLogger(__name__)

POLL_SECONDS = 0.02


@dataclass
class StreamJob(ABC):
    """A streaming job that writes under ``folder``. A new instance on the same directories resumes the previous run.

    After a failure, Spark replays the in-flight batch; it is skipped if its outputs are already published.
    Jobs do not set watermarks: late messages update the stored results, so no window state has to be kept in memory.
    """

    spark: SparkSession
    folder: str | Location
    _: KW_ONLY
    recovery_folder: str | Location | None = None

    output_mode = "append"

    # Whether the outputs record what has been consumed, so the job can resume without its checkpoint.
    outlives_checkpoint = False

    def __post_init__(self):
        self.folder = Location(self.spark, self.folder)
        self.recovery_folder = Location(
            self.spark, self.recovery_folder or self.folder / "checkpoint"
        )
        self.batches = BatchFolders(
            self.spark, self.folder, self.recovery_folder, self.outlives_checkpoint
        )

    def begin(self, pending: Location) -> None:
        """Write the job's initial state. Called once before the first batch, and not again on restart."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, pending: Location) -> None:
        """Write one batch's outputs under ``pending``. Checkpoints created here are scoped to the batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's main output from the batches published so far."""

    def start(self, stream: DataFrame, interval_seconds: float = 0) -> StreamingQuery:
        """Run in the background until stopped, triggering a batch every ``interval_seconds``."""
        return self._launch(
            stream,
            self._handle,
            processingTime=f"{int(interval_seconds * 1000)} milliseconds",
        )

    def drain(self, stream: DataFrame, max_batches: int | None = None) -> None:
        """Process all currently available data and return, or stop early after ``max_batches``."""
        if max_batches is not None and max_batches < 1:
            raise ValueError(f"at least one batch has to be allowed, got {max_batches}")
        num_processed = 0
        done, started = threading.Event(), threading.Event()

        def handle_batch(batch: DataFrame, batch_id: int) -> None:
            nonlocal num_processed
            num_processed += self._handle(batch, batch_id)
            if num_processed == max_batches:
                done.set()
                # Block until the query is stopped; returning earlier would let the next batch start.
                while started.wait() and query.isActive:
                    time.sleep(POLL_SECONDS)

        if _has_python_source(stream):
            query = self._launch(stream, handle_batch, processingTime="0 seconds")
            await_completion = query.processAllAvailable
        else:
            query = self._launch(stream, handle_batch, availableNow=True)
            await_completion = query.awaitTermination
        started.set()
        with ThreadPoolExecutor(1) as pool:
            try:
                future = pool.submit(await_completion)
                future.add_done_callback(lambda _: done.set())
                done.wait()
                if num_processed != max_batches:
                    future.result()
            finally:
                query.stop()

    def _launch(
        self, stream: DataFrame, handler: Callable[[DataFrame, int], object], **trigger
    ) -> StreamingQuery:
        if not self.batches.published:
            with self.batches.publishing(0) as pending:
                self.begin(pending)
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(handler)
        )
        return (
            writer.option("checkpointLocation", str(self.recovery_folder))
            .trigger(**trigger)
            .start()
        )

    def _handle(self, batch: DataFrame, batch_id: int) -> bool:
        """Process a batch unless it is already published. Return whether it was processed."""
        if self.batches.has(batch_id + 1):
            log.info("batch %d was published before the restart", batch_id + 1)
            if self.output_mode != "append":
                # Spark only updates its state store when the batch is evaluated.
                batch.write.format("noop").mode("append").save()
            return False
        with self.batches.publishing(batch_id + 1) as pending, temporary_checkpoints():
            self.process(batch, pending)
        return True


def _has_python_source(stream: DataFrame) -> bool:
    """Return whether the stream reads from a Python data source.

    These sources cannot report where their data ends, so an ``availableNow`` trigger would stop after one batch.
    """
    leaves = stream._jdf.queryExecution().analyzed().collectLeaves()
    relations = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "StreamingRelationV2"
    )
    return any(
        "PythonDataSource" in relation.source().toString() for relation in relations
    )
