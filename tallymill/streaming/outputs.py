"""Output storage for streaming jobs: plain Parquet and text directories, with one parent directory per batch.

    <folder>/start-000001/batch-0000000007/<output>/part-...

Each batch writes all its outputs to a staging directory and publishes them atomically with a single rename.
A ``start-*`` directory covers the lifetime of one Spark checkpoint.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.ordering import top_rows_per_group
from tallymill.paths import Location
from tallymill.plans.bounded import create_local_dataframe
from tallymill.settings import REWRITE_BYTES

# Reduces any combination of existing and new rows to one row per key.
Merge = Callable[[DataFrame], DataFrame]


class PublishedBatches:
    """The batches published in a job's ``start-*`` directories under ``root``, oldest first."""

    def __init__(
        self,
        spark: SparkSession,
        root: Location,
        start_dirs: Sequence[Location] | None = None,
    ):
        self._spark, self.root = spark, root
        start_dirs = root.children("start-") if start_dirs is None else start_dirs
        self.published = [
            batch for start_dir in start_dirs for batch in start_dir.children("batch-")
        ]

    def read(self, output: str, schema: str) -> DataFrame:
        """Read ``output`` from all published batches for auditing. For results, the job's tables are much cheaper."""
        return self.read_folders(
            [batch / output for batch in self.published if (batch / output).exists()],
            schema,
        )

    def read_folders(self, paths: Sequence[Location], schema: str) -> DataFrame:
        if not paths:
            return create_local_dataframe(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(*map(str, paths))


class BatchFolders(PublishedBatches):
    """Stages and publishes the batches of a running job."""

    def __init__(
        self,
        spark: SparkSession,
        root: Location,
        checkpoint_dir: Location,
        include_history: bool,
    ):
        """Resume the current ``start-*`` directory, or allocate a new one if ``checkpoint_dir`` has no checkpoint.

        Batches from earlier checkpoints are only included if ``include_history`` is set.
        """
        start_dirs = root.children("start-")
        marker = checkpoint_dir / "start"
        if not marker.exists():
            last_start_number = (
                int(start_dirs[-1].name.removeprefix("start-")) if start_dirs else 0
            )
            marker.write_text(f"start-{last_start_number + 1:06d}")
        self.folder = root / marker.read_text()
        super().__init__(spark, root, start_dirs if include_history else [self.folder])

    def has(self, batch_number: int) -> bool:
        return self._location(batch_number).exists()

    def next_id(self) -> str:
        """Return the ID of the batch being written. The ID is stable across retries."""
        return f"{self.folder.name}/{len(self.published)}"

    @contextmanager
    def publishing(self, batch_number: int) -> Iterator[Location]:
        """Yield a staging directory for a batch's outputs and publish it if the block exits without an error."""
        pending = self.folder / f"pending-{uuid.uuid4().hex}"
        pending.make_folder()
        try:
            yield pending
            pending.move_to(self._location(batch_number))
        except BaseException:
            pending.remove()
            raise
        self.published.append(self._location(batch_number))

    def _location(self, batch_number: int) -> Location:
        return self.folder / f"batch-{batch_number:010d}"


class KeyedTable:
    """A persisted table with one row per key, updated by upserting each batch.

    The table consists of a few segments (Parquet directories), each larger than all newer ones combined. An upsert
    compacts the new rows with the most recent segments that are small or break this invariant, and lists the older
    ones in a manifest. Segment count and write amplification therefore grow only logarithmically with table size.
    """

    def __init__(self, batches: PublishedBatches, name: str, schema: str, merge: Merge):
        self._batches = batches
        self._name = name
        self._schema = schema
        self._merge = merge
        self._older_list = f"{name}-continues"
        self._own_batches: set[int] = set()

    def read(self) -> DataFrame:
        """Read the table as of the last published batch. Its files remain valid until the batch after next starts."""
        segments = self._folders()
        rows = self._batches.read_folders(segments, self._schema)
        return self._merge(rows) if len(segments) > 1 else rows

    def unmerged(self) -> DataFrame:
        """Read the stored rows, possibly several per key, so callers can filter by key before merging."""
        return self._batches.read_folders(self._folders(), self._schema)

    def upsert(self, rows: DataFrame, pending: Location) -> None:
        """Merge ``rows`` into the table as part of the batch staged in ``pending``."""
        segments = self._folders()
        self._remove_superseded(segments)
        sizes = [segment.size() for segment in segments]
        threshold = REWRITE_BYTES.get(rows.sparkSession)
        cutoff = next(
            (
                i
                for i, size in enumerate(sizes)
                if size <= max(threshold, sum(sizes[i + 1 :]))
            ),
            len(sizes),
        )
        if segments[cutoff:]:
            rows = rows.unionByName(
                self._batches.read_folders(segments[cutoff:], self._schema)
            )
        self._merge(rows).write.parquet(str(pending / self._name))
        if cutoff:
            retained_paths = (
                str(segment).removeprefix(f"{self._batches.root}/")
                for segment in segments[:cutoff]
            )
            (pending / self._older_list).write_text("\n".join(retained_paths))
        self._own_batches.add(len(self._batches.published))

    def _folders(self) -> list[Location]:
        """Return the table's active segments, oldest first."""
        for batch in reversed(self._batches.published):
            if (batch / self._name).exists():
                manifest = batch / self._older_list
                retained_paths = (
                    manifest.read_text().split("\n") if manifest.exists() else []
                )
                return [
                    *(self._batches.root / path for path in retained_paths),
                    batch / self._name,
                ]
        return []

    def _remove_superseded(self, active_segments: Sequence[Location]) -> None:
        """Delete superseded segments written by this instance. Segments from earlier runs are never deleted."""
        published = self._batches.published
        for index in sorted(self._own_batches):
            if (
                index < len(published)
                and published[index] / self._name not in active_segments
            ):
                (published[index] / self._name).remove()
                self._own_batches.remove(index)


def write_and_read(rows: DataFrame, path: Location) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, so downstream steps do not recompute them."""
    rows.write.parquet(str(path))
    return rows.sparkSession.read.schema(rows.schema).parquet(str(path))


def appending(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged. This is the merge function for append-only tables, whose keys never repeat."""
    return rows


def merge_by_sum(*keys: str) -> Merge:
    """Return a merge function that groups by ``keys`` and sums all other columns."""
    return lambda rows: rows.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in rows.columns if name not in keys]
    )


def merge_keep_first(keys: Sequence[str], order_by: Sequence[Column | str]) -> Merge:
    """Return a merge function that deduplicates on ``keys`` across batches, keeping the first row by ``order_by``."""
    return lambda rows: top_rows_per_group(rows, keys, order_by, 1).drop("place")
