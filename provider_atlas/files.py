"""File utilities for publishing data to any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def get_input_file_sizes(df: DataFrame, fewer_than: float) -> list[int] | None:
    """Return input file sizes in bytes. Exit early with None at `fewer_than` or more files."""
    uris = df._jdf.inputFiles()
    if len(uris) >= fewer_than:
        return None
    return [status.getLen() for status in _get_file_statuses(df.sparkSession, uris)]


def find_empty_files(df: DataFrame) -> list[tuple[str, int]]:
    """Return the path and modification time (ms) of each zero-byte input file, which scans skip."""
    statuses = _get_file_statuses(df.sparkSession, df.inputFiles())
    empty_files = [status for status in statuses if not status.getLen()]
    return [
        (status.getPath().toString(), status.getModificationTime())
        for status in empty_files
    ]


def _get_file_statuses(spark: SparkSession, uris: Iterable[str]) -> list:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    java_uri = getattr(spark._jvm, "java.net.URI")
    paths = [hadoop_path(java_uri(uri)) for uri in uris]
    hadoop_conf = spark._jsc.hadoopConfiguration()
    return [path.getFileSystem(hadoop_conf).getFileStatus(path) for path in paths]


class Folder:
    """A directory on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(str(path))
        self._system = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(location).toString()

    def _entry(self, name: str):
        return self._hadoop_path(self.path_of(name))

    def path_of(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path.rstrip('/')}/{name}"

    def has(self, name: str) -> bool:
        """Check whether a file or subdirectory with this name exists."""
        return self._system.exists(self._entry(name))

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._system.mkdirs(self._entry(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        statuses = self._system.globStatus(self._entry(pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, or None, without fetching the others."""
        statuses = self._system.globStatus(self._entry(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def read_json(self, name: str) -> dict:
        """Read a small JSON file."""
        stream = self._system.open(self._entry(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: dict) -> None:
        """Write a small JSON file atomically. The file must not already exist."""
        temp_name = f"_pending-{uuid.uuid4().hex}"
        stream = self._system.create(self._entry(temp_name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(
        self, name: str, new_name: str, target_dir: "Folder | None" = None
    ) -> None:
        """Rename an entry, optionally moving it to `target_dir`. Raise if the target exists."""
        path = (target_dir or self).path_of(new_name)
        target = self._hadoop_path(path)
        if self._system.exists(target):
            raise FileExistsError(path)
        self._system.mkdirs(target.getParent())
        if not self._system.rename(self._entry(name), target):
            raise OSError(f"Could not move {self.path_of(name)} to {path}")

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory and delete it when the block exits."""
        with self.draft(prefix) as name:
            yield name
        self._system.delete(self._entry(name), True)

    @contextmanager
    def draft(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory and delete it if the block raises."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.make(name)
        try:
            yield name
        except Exception:
            self._system.delete(self._entry(name), True)
            raise
