"""Versioned table storage with atomic multi-table commits.

Spark commits one folder at a time, but a load changes eight tables. A job therefore writes to new folders
and then publishes one small manifest that lists the folders of every table. Readers start from the
latest manifest and never see uncommitted data. Published files are never modified or deleted.
"""

from __future__ import annotations

import json
import logging
import posixpath
import uuid
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardstar.errors import ConfigurationError, PublishConflictError
from wardstar.session import concurrent_writers, resolve_output_folder, run_concurrently
from wardstar.sources.filesystem import SharedPath
from wardstar.sources.stored_rows import StoredRows, write_parts, write_rows

logger = logging.getLogger(__name__)


class Snapshot(Mapping[str, DataFrame]):
    """The tables, metadata and artifacts of one version.

    `notes` holds small JSON values. `attachments` holds the folders of non-table artifacts, such as models.
    """

    def __init__(
        self,
        store: TableStore,
        version: int,
        stored: Mapping[str, StoredRows],
        notes: Mapping[str, Any],
        attachments: Mapping[str, str],
    ):
        self.store = store
        self.spark = store.spark
        self.version = version
        self.stored = dict(stored)
        self.notes = dict(notes)
        self.attachments = dict(attachments)

    def __getitem__(self, name: str) -> DataFrame:
        return self.stored[name].read(self.spark)

    def __contains__(self, name: object) -> bool:
        return name in self.stored

    def __iter__(self) -> Iterator[str]:
        return iter(self.stored)

    def __len__(self) -> int:
        return len(self.stored)


class Draft(Snapshot):
    """The next, uncommitted version. It reads its own writes, which other readers cannot see until `publish`."""

    def __init__(self, base: Snapshot):
        super().__init__(
            base.store, base.version + 1, base.stored, base.notes, base.attachments
        )
        self.base = base

    def added(self, name: str) -> DataFrame:
        """Return the rows that this draft wrote to a table, without scanning older data."""
        table = self.stored[name]
        appended = (
            table.since(self.base.stored[name].bookmark) if name in self.base else None
        )
        return (appended or table).read(self.spark)

    def write(self, name: str, df: DataFrame) -> StoredRows:
        """Stage `df` in a new folder without adding it to a table."""
        return write_rows(df, self.store.new_folder(name))

    def split(
        self,
        name: str,
        df: DataFrame,
        partition_col: Column,
        partition_values: Sequence[str],
    ) -> list[StoredRows]:
        """Like `write`, but partitioned by `partition_col` so that each partition can go to a different table."""
        with concurrent_writers(df.sparkSession, len(partition_values)):
            return write_parts(
                df, self.store.new_folder(name), partition_col, partition_values
            )

    def attach(self, name: str) -> str:
        """Register an attachment and return the new folder to write it to."""
        self.attachments[name] = self.store.new_folder(name)
        return self.attachments[name]

    def replace(self, name: str, rows: DataFrame | StoredRows) -> StoredRows:
        """Overwrite the table with `rows`."""
        self.stored[name] = (
            rows if isinstance(rows, StoredRows) else self.write(name, rows)
        )
        return self.stored[name]

    def append(self, name: str, rows: DataFrame | StoredRows) -> StoredRows:
        """Append `rows` to the table without rewriting existing files, and return the appended rows."""
        appended = rows if isinstance(rows, StoredRows) else self.write(name, rows)
        self.stored[name] = self.stored[name] + appended if name in self else appended
        return appended

    def drop(self, *names: str) -> None:
        """Drop tables from the next version. Their files are retained for earlier versions."""
        for name in names:
            self.stored.pop(name, None)

    def publish(self) -> Snapshot:
        """Commit all changes atomically. Fails if another writer has published since the draft was created."""
        return self.store.publish(self)


class TableStore:
    """A folder of tables with a numbered version history."""

    def __init__(self, spark: SparkSession, location: str):
        if not location:
            raise ConfigurationError("no folder was given for the tables")
        self.spark = spark
        self.location = str(SharedPath(spark, str(location)))

    def new_folder(self, name: str) -> str:
        return f"{self.location}/data/{name}-{uuid.uuid4().hex}"

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load a published version, defaulting to the latest. Version 0 has no tables."""
        if version is None:
            manifest_names = SharedPath(
                self.spark, f"{self.location}/versions"
            ).child_names()
            stems = [name.removesuffix(".json") for name in manifest_names]
            version = max((int(stem) for stem in stems if stem.isdigit()), default=0)
        if version == 0:
            return Snapshot(self, 0, {}, {}, {})
        manifest = json.loads(self._manifest(version).read_text())
        stored = {
            name: StoredRows(
                StructType.fromJson(table["schema"]),
                tuple(map(self._absolute, table["folders"])),
                table["format"],
            )
            for name, table in manifest["tables"].items()
        }
        attachments = {
            name: self._absolute(folder)
            for name, folder in manifest["attachments"].items()
        }
        return Snapshot(self, version, stored, manifest["notes"], attachments)

    def draft(self) -> Draft:
        return Draft(self.snapshot())

    def publish(self, draft: Draft) -> Snapshot:
        tables = {
            name: {
                "folders": list(map(self._relative, table.folders)),
                "format": table.file_format,
                "schema": table.schema.jsonValue(),
            }
            for name, table in sorted(draft.stored.items())
        }
        attachments = {
            name: self._relative(folder) for name, folder in draft.attachments.items()
        }
        manifest = {"notes": draft.notes, "attachments": attachments, "tables": tables}
        if not self._manifest(draft.version).create_once(json.dumps(manifest)):
            raise PublishConflictError(
                f"version {draft.version} of {self.location} is already published"
            )
        logger.info("published version %d of %s", draft.version, self.location)
        return self.snapshot(draft.version)

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> Snapshot:
        """Overwrite the given tables concurrently and publish them as one version."""
        draft = self.draft()
        run_concurrently(
            self.spark,
            [partial(draft.replace, name, df) for name, df in tables.items()],
        )
        return draft.publish()

    def unused_folders(self) -> list[str]:
        """List data folders that the latest version does not reference, for use by a retention job.

        Besides overwritten tables and abandoned drafts, this includes the uncommitted output of running jobs.
        """
        latest = self.snapshot()
        used = {
            folder for table in latest.stored.values() for folder in table.folders
        } | {*latest.attachments.values()}
        # In a partitioned folder, the quarantine partition may stay referenced long after the others.
        used_parents = {posixpath.dirname(folder) for folder in used}

        def find_unused(parent: str) -> Iterator[str]:
            for name in SharedPath(self.spark, parent).child_names():
                folder = f"{parent}/{name}"
                if folder in used_parents:
                    yield from find_unused(folder)
                elif folder not in used and not name.startswith(("_", ".")):
                    yield folder

        return sorted(find_unused(f"{self.location}/data"))

    def _manifest(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.location}/versions/{version:010d}.json")

    def _relative(self, folder: str) -> str:
        """Make the store's own folders relative to its root, so that manifests survive a move or copy."""
        return folder.replace(f"{self.location}/data/", "./data/", 1)

    def _absolute(self, folder: str) -> str:
        return self.location + folder[1:] if folder.startswith("./") else folder


def open_output_store(spark: SparkSession, output_dir: str | None = None) -> TableStore:
    """Open a job's output store at `output_dir`, or in a new folder if none is given."""
    return TableStore(spark, resolve_output_folder(spark, output_dir))
