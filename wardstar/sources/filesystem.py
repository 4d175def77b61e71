"""File utilities for any file system that Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import posixpath
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class SharedPath:
    """A path resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def child_names(self) -> list[str]:
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path) or []
        ]

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_bytes(self, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(bytearray(content))

    def rename(self, target: SharedPath) -> bool:
        """Move this path to `target` unless `target` exists. Return whether it was moved."""
        return not target.exists() and self._fs.rename(self._path, target._path)

    def create_once(self, text: str) -> bool:
        """Create the file if absent, via a temp file to avoid partial writes. Return whether it was created."""
        temp_path = SharedPath(
            self._spark, f"{posixpath.dirname(str(self))}/_pending-{uuid.uuid4().hex}"
        )
        temp_path.write_bytes(text.encode())
        return temp_path.rename(self)


class ManagedFolder(SharedPath):
    """A new, uniquely named folder under `parent`. This library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
