"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from wardstar.session import get_shared_root
from wardstar.sources.filesystem import ManagedFolder
from wardstar.sources.stored_rows import (
    DENSE_CODEC,
    StoredRows,
    write_parts,
    write_rows,
)

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a new scratch path in shared storage.

    The path is deleted when the enclosing `scratch_scope` exits, or at application exit if no scope is active.
    """
    folder = ManagedFolder(spark, f"{get_shared_root(spark)}/scratch")
    scope_folders = _scope.get()
    if scope_folders is None:
        folder.remove_at_exit()
    else:
        scope_folders.append(folder)
    return f"{folder}/rows"


def write_scratch(rows: DataFrame) -> StoredRows:
    return write_rows(rows, new_scratch_folder(rows.sparkSession))


def write_scratch_partitions(
    rows: DataFrame, partition_col: Column, values: Sequence[str]
) -> list[StoredRows]:
    """Write `rows` to scratch storage, partitioned by `partition_col`."""
    return write_parts(
        rows, new_scratch_folder(rows.sparkSession), partition_col, values
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and read them back.

    This avoids recomputation, truncates the lineage and gives the optimizer accurate size statistics.
    """
    return write_scratch(rows).read(rows.sparkSession)


def materialize_text(rows: DataFrame) -> DataFrame:
    """Materialize a large, text-heavy DataFrame with a compression codec that roughly halves the file size."""
    return write_rows(
        rows, new_scratch_folder(rows.sparkSession), compression=DENSE_CODEC
    ).read(rows.sparkSession)


@contextmanager
def temporary(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` and delete the files on block exit, so that a loop can free storage after each iteration."""
    folder = ManagedFolder(
        rows.sparkSession, f"{get_shared_root(rows.sparkSession)}/scratch"
    )
    try:
        yield write_rows(rows, f"{folder}/rows").read(rows.sparkSession)
    finally:
        folder.remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch files written in the block so that they don't accumulate in a long-running job."""
    scope_folders: list[ManagedFolder] = []
    token = _scope.set(scope_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scope_folders:
            folder.remove()
