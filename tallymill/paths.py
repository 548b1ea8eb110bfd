"""Paths on any file system Spark is configured for (HDFS, a shared mount, local disk)."""

from __future__ import annotations

import copy
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str | Location):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._text = self._system.makeQualified(hadoop_path).toString()

    @classmethod
    def of_uri(cls, spark: SparkSession, uri: str) -> Location:
        """Create a location from a percent-encoded URI, such as one returned by ``DataFrame.inputFiles``."""
        return cls(spark, unquote(uri))

    def __str__(self) -> str:
        return self._text

    def __repr__(self) -> str:
        return f"Location({self._text!r})"

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Location) and self._text == other._text

    def __hash__(self) -> int:
        return hash(self._text)

    def __truediv__(self, name: str) -> Location:
        return self._at(f"{self._text.rstrip('/')}/{name}")

    def _at(self, path: str) -> Location:
        other = copy.copy(self)
        other._text = path
        return other

    @property
    def _path(self):
        return self._path_class(self._text)

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def children(self, prefix: str = "") -> list[Location]:
        """List the entries whose names start with ``prefix``, sorted by name. Empty if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return [self / name for name in sorted(names) if name.startswith(prefix)]

    def size(self) -> int:
        """Return the total size of this file or directory tree in bytes."""
        return self._system.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file. Fails without overwriting if the file already exists."""
        if self.exists():
            raise FileExistsError(str(self))
        temp_file = self._at(f"{self}.{uuid.uuid4().hex}")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, which must not exist yet."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def set_modified(self, epoch_millis: int) -> None:
        """Set the modification time, raising ``OSError`` if the file system silently ignores the update."""
        self._system.setTimes(self._path, epoch_millis, -1)
        if self._system.getFileStatus(self._path).getModificationTime() != epoch_millis:
            raise OSError(f"cannot set the modification time of {self}")

    def remove(self) -> None:
        """Delete recursively. Use only on paths the caller wrote during this run."""
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete when the application exits. Use only on paths the caller created during this run."""
        self._system.deleteOnExit(self._path)
