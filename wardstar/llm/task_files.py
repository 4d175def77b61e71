"""Helpers for reading and writing binary files in shared storage from Spark tasks."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from wardstar.errors import ConfigurationError
from wardstar.sources.filesystem import SharedPath


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and a path within it."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


def unused_folder(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified path. It must be empty, so existing files are never overwritten or read."""
    path = SharedPath(spark, folder)
    if path.child_names():
        raise ConfigurationError(f"{folder} is not empty")
    return str(path)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to `path` on success. A failed attempt leaves only a hidden file."""
    filesystem, fs_path = _resolve_filesystem(path)
    folder = posixpath.dirname(fs_path)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/_pending-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)
