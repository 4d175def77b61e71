"""Write DataFrames to new folders and track the metadata needed to read them back."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardstar.sources.filesystem import SharedPath

# Preserve values in CSV: escape quotes by doubling, disable trimming and allow line breaks in quoted fields.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
FORMAT_OPTIONS = {"parquet": {}, "csv": CSV_OPTIONS | {"lineSep": "\n"}}

# Compresses text-heavy Parquet files much better than Spark's default codec.
DENSE_CODEC = "zstd"


@dataclass(frozen=True)
class StoredRows:
    """A reference to a stored dataset: its schema, folders and file format."""

    schema: StructType
    folders: tuple[str, ...] = ()
    file_format: str = "parquet"

    def read(self, spark: SparkSession) -> DataFrame:
        if not self.folders:
            # The optimizer recognizes this as an empty relation and prunes the joins and unions that use it.
            null_row_df = (
                spark.range(1)
                .select(F.lit(None).cast(self.schema).alias("row"))
                .select("row.*")
            )
            return null_row_df.filter(F.lit(False))
        reader = spark.read.format(self.file_format).options(
            **FORMAT_OPTIONS[self.file_format]
        )
        return reader.schema(self.schema).load(
            list(self.folders), recursiveFileLookup=True
        )

    def keeping(self, columns: Sequence[str]) -> StoredRows:
        """Return a reference to the same files with the schema projected to `columns`."""
        return replace(self, schema=StructType([self.schema[name] for name in columns]))

    @property
    def bookmark(self) -> str | None:
        """The most recently appended folder, used as the offset for incremental reads."""
        return self.folders[-1] if self.folders else None

    def since(self, bookmark: str | None) -> StoredRows | None:
        """Return the rows appended after `bookmark`, or None if it is not found, e.g. after a table rewrite."""
        if bookmark not in self.folders:
            return None
        return replace(self, folders=self.folders[self.folders.index(bookmark) + 1 :])

    def __add__(self, other: StoredRows) -> StoredRows:
        """Union both datasets and merge their schemas. Columns missing from either side are read as null."""
        new_fields = [
            field for field in other.schema if field.name not in self.schema.names
        ]
        return replace(
            self,
            schema=StructType([*self.schema, *new_fields]),
            folders=self.folders + other.folders,
        )


def write_rows(
    df: DataFrame, folder: str, file_format: str = "parquet", **options: str
) -> StoredRows:
    df.write.format(file_format).options(**FORMAT_OPTIONS[file_format] | options).save(
        folder
    )
    return StoredRows(df.schema, (folder,), file_format)


def write_parts(
    df: DataFrame, folder: str, partition_col: Column, partition_values: Sequence[str]
) -> list[StoredRows]:
    """Write `df` in one pass, partitioned by `partition_col`, and return one `StoredRows` per partition value."""
    df.withColumn("part", partition_col).write.partitionBy("part").parquet(
        folder, compression=DENSE_CODEC
    )
    written_dirs = SharedPath(df.sparkSession, folder).child_names()
    partition_dirs = [f"part={value}" for value in partition_values]
    return [
        StoredRows(df.schema, (f"{folder}/{name}",) if name in written_dirs else ())
        for name in partition_dirs
    ]
