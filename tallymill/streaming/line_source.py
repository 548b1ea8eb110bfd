"""A custom streaming source built on Spark's Python data source API.

It emits one row per line of a text column in Parquet files. Reads run on the executors, and a task that loses its
connection reconnects and resumes after the last line it emitted.

An offset is a byte position in the files concatenated in path order, so planning a batch only needs a file listing.
A byte range of a file maps proportionally to its row groups, or to its rows if the row groups are larger than a
task's split. New files must sort after the existing ones.
"""

import logging
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tallymill.paths import Location
from tallymill.plans.shipping import register_pickle_by_value

log = logging.getLogger(__name__)

TEXTS_PER_READ = 1024
MAX_RECONNECTS = 5
FIRST_PAUSE_SECONDS = 0.1

register_pickle_by_value(__name__)


def stream_lines(
    spark: SparkSession,
    path: Location,
    column: str,
    progress: Location,
    bytes_per_task: int,
    tasks_per_batch: int,
) -> DataFrame:
    """Return a stream of ``line`` rows. The ``progress`` directory must stay paired with the query's checkpoint."""
    spark.dataSource.register(LineSource)
    uris = {
        "path": quote(str(path), safe="/:@"),
        "progress": quote(str(progress), safe="/:@"),
    }
    limits = {"bytesPerTask": bytes_per_task, "tasksPerBatch": tasks_per_batch}
    return (
        spark.readStream.format(LineSource.name())
        .options(column=column, **uris, **limits)
        .load()
    )


class LineSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "tallymill_lines"

    def schema(self) -> str:
        return "line string"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return LineReader(self.options)


@dataclass
class FileSplit(InputPartition):
    """The byte range ``[start, stop)`` of a file of ``size`` bytes."""

    path: str
    size: int
    start: int
    stop: int


class LineReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self._system, self._root = fs.FileSystem.from_uri(options["path"])
        self._progress_system, self._progress = fs.FileSystem.from_uri(
            options["progress"]
        )
        self._column = options["column"]
        self._task_bytes = int(options["bytesPerTask"])
        self._batch_bytes = self._task_bytes * int(options["tasksPerBatch"])
        self._own_marker: str | None = None
        self._listing: list[tuple[str, int]] = []

    def __getstate__(self) -> dict:
        """Exclude the cached file listing when the reader is pickled for tasks."""
        return {**vars(self), "_listing": []}

    def initialOffset(self) -> dict:
        return {"position": 0}

    def latestOffset(self) -> dict:
        """Advance the offset by at most one batch.

        Spark does not pass in its current offset, so each new offset is recorded in a marker file.
        """
        last_position = self._last_offer()
        position = min(
            last_position + self._batch_bytes,
            sum(size for _, size in self._files_up_to(last_position + 1)),
        )
        if position > last_position:
            self._mark(position)
        return {"position": position}

    def partitions(self, start: dict, end: dict) -> list[FileSplit]:
        if end["position"] < start["position"]:
            raise ValueError(
                "files were removed, or the progress folder does not belong to this checkpoint"
            )
        files = self._files_up_to(end["position"])
        splits = []
        for (path, size), file_offset in zip(
            files, accumulate((size for _, size in files), initial=0)
        ):
            start_byte = max(start["position"] - file_offset, 0)
            stop_byte = min(end["position"] - file_offset, size)
            for split_start in range(start_byte, stop_byte, self._task_bytes):
                splits.append(
                    FileSplit(
                        path,
                        size,
                        split_start,
                        min(split_start + self._task_bytes, stop_byte),
                    )
                )
        return splits

    def read(self, partition: FileSplit) -> Iterator[pa.RecordBatch]:
        for texts in reconnecting(
            lambda skip_rows: self._read_texts(partition, skip_rows)
        ):
            normalised = pc.replace_substring(
                pc.replace_substring(texts, "\r\n", "\n"), "\r", "\n"
            )
            lines = pc.list_flatten(pc.split_pattern(normalised, "\n")).cast(
                pa.string()
            )
            if len(lines):
                yield pa.record_batch([lines], names=["line"])

    def _read_texts(self, share: FileSplit, skip_rows: int) -> Iterator[pa.Array]:
        """Yield the split's text values after the first ``skip_rows``, reading only the row groups needed."""
        with pq.ParquetFile(share.path, filesystem=self._system) as file:
            row_counts = [
                file.metadata.row_group(i).num_rows for i in range(file.num_row_groups)
            ]
            offsets = list(accumulate(row_counts, initial=0))
            bounds = (
                offsets
                if share.size <= len(row_counts) * self._task_bytes
                else range(offsets[-1] + 1)
            )
            start_row, stop_row = (
                bounds[(len(bounds) - 1) * byte // share.size]
                for byte in (share.start, share.stop)
            )
            start_row += skip_rows
            row_groups = [
                i
                for i in range(len(row_counts))
                if offsets[i] < stop_row and offsets[i + 1] > start_row
            ]
            if not row_groups:
                return
            current_row = offsets[row_groups[0]]
            for batch in file.iter_batches(
                TEXTS_PER_READ, row_groups, [self._column], use_threads=False
            ):
                if current_row >= stop_row:
                    break
                yield batch[self._column][
                    max(start_row - current_row, 0) : stop_row - current_row
                ]
                current_row += batch.num_rows

    def _files_up_to(self, position: int) -> list[tuple[str, int]]:
        """Return file paths and sizes, refreshing the cached listing only if it ends before ``position``."""
        if sum(size for _, size in self._listing) < position:
            self._listing = [(file.path, file.size) for file in self._list_files()]
        return self._listing

    def _list_files(self) -> list[fs.FileInfo]:
        root = self._system.get_file_info(self._root)
        if root.is_file:
            return [root]
        entries = self._system.get_file_info(
            fs.FileSelector(self._root, recursive=True)
        )
        data_files = [
            file
            for file in entries
            if file.is_file and not _is_hidden(file.path.removeprefix(root.path))
        ]
        return sorted(data_files, key=lambda file: file.path)

    def _last_offer(self) -> int:
        markers = self._progress_system.get_file_info(
            fs.FileSelector(self._progress, allow_not_found=True)
        )
        return max(
            (int(marker.base_name) for marker in markers if marker.base_name.isdigit()),
            default=0,
        )

    def _mark(self, position: int) -> None:
        previous_marker, self._own_marker = (
            self._own_marker,
            f"{self._progress}/{position}",
        )
        self._progress_system.create_dir(self._progress)
        self._progress_system.open_output_stream(self._own_marker).close()
        if previous_marker:
            self._progress_system.delete_file(previous_marker)


def reconnecting(connect: Callable[[int], Iterator[pa.Array]]) -> Iterator[pa.Array]:
    """Yield the arrays from ``connect(skip_rows)``, reconnecting with exponential backoff after I/O errors."""
    rows_read = failures = 0
    while True:
        try:
            for texts in connect(rows_read):
                if len(texts):
                    rows_read, failures = rows_read + len(texts), 0
                    yield texts
            return
        except OSError as error:
            failures += 1
            if failures > MAX_RECONNECTS:
                raise
            log.warning("reconnecting after %d rows: %s", rows_read, error)
            time.sleep(FIRST_PAUSE_SECONDS * 2 ** (failures - 1))


def _is_hidden(relative_path: str) -> bool:
    return any(part.startswith(("_", ".")) for part in relative_path.split("/"))
