"""Batch and streaming access to a job's input tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardstar.errors import ConfigurationError
from wardstar.schema import SCHEMAS
from wardstar.sources.filesystem import SharedPath
from wardstar.sources.store import TableStore
from wardstar.sources.stored_rows import StoredRows

# Any mapping from table name to DataFrame: a TableFolder, a published Snapshot or a plain dict.
Tables = Mapping[str, DataFrame]

# Limit the number of files per micro-batch. A file moved into a watched folder keeps its modification
# time, and the default maxFileAge would skip it if it is over a week older than the newest file.
FILE_STREAM_OPTIONS = {"maxFilesPerTrigger": 10_000, "maxFileAge": "36500d"}


class TableFolder(Mapping[str, DataFrame]):
    """The tables in a folder: those in the latest snapshot, plus any file or folder named `<table>.parquet`.

    Schemas are declared, never inferred, so opening a table does not trigger a Spark job.
    """

    def __init__(self, spark: SparkSession, folder: str):
        store = TableStore(spark, folder)
        self.spark = spark
        self.folder = store.location
        self._published = store.snapshot().stored

    def stored(self, name: str) -> StoredRows:
        return self._published.get(name) or StoredRows(
            SCHEMAS[name], (self._path(name),)
        )

    def is_published(self, name: str) -> bool:
        return name in self._published

    def stream(self, name: str) -> DataFrame:
        """Read the table as a file stream that picks up files as they are added."""
        if self.is_published(name):
            raise ConfigurationError(
                f"{name} cannot be streamed: a published table's files may be rewritten"
            )
        # Spark's file stream source requires a directory or a glob. Use a glob so that a single file also works.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .options(**FILE_STREAM_OPTIONS)
            .parquet(pattern)
        )

    def stream_publications(self) -> DataFrame:
        """Stream this folder's manifests, one row per published version."""
        return self.spark.readStream.options(**FILE_STREAM_OPTIONS).text(
            f"{self.folder}/versions"
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self.stored(name).read(self.spark)

    def __contains__(self, name: object) -> bool:
        return self.is_published(name) or (
            name in SCHEMAS and SharedPath(self.spark, self._path(name)).exists()
        )

    def __iter__(self) -> Iterator[str]:
        return (name for name in SCHEMAS | self._published if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def create_views(tables: Tables) -> None:
    """Register each table as a temporary view with the same name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has a known size and needs no Python worker to scan."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {
        name: [row[position] for row in rows]
        for position, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)
