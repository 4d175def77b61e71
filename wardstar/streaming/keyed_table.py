"""An upsert sink for streaming aggregations."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardstar.sources.scratch import scratch_scope
from wardstar.sources.store import Draft, Snapshot, TableStore
from wardstar.sources.stored_rows import StoredRows
from wardstar.streaming.running import StateSize, run_available_now

# Transforms the updated rows of a micro-batch before they are upserted.
UpsertTransform = Callable[[Draft, DataFrame], DataFrame]


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: each upsert writes only its own rows, as a layer that supersedes older rows by key.

    Layers are compacted once there are more than `max_layers`. Rows hold absolute values, not increments, so
    replaying a micro-batch after a crash is idempotent.
    """

    store: TableStore
    name: str
    keys: Sequence[str]
    max_layers: int = 16
    state: StateSize = StateSize.LARGE

    def follow(
        self,
        aggregated_df: DataFrame,
        transform: UpsertTransform | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Upsert a streaming aggregation's updated groups until it has caught up, then return the table.

        If `transform` changes the columns, pass its output schema as `schema`.
        """

        def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
            draft = self.store.draft()
            with scratch_scope():
                self.upsert(
                    draft, transform(draft, batch_df) if transform else batch_df
                )
            draft.publish()

        self._create_if_missing(schema or aggregated_df.schema)
        writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
            upsert_batch
        )
        run_available_now(
            self.store.spark,
            writer,
            f"{self.store.location}/checkpoints/{self.name}",
            self.state,
        )
        return self.read(self.store.snapshot())

    def upsert(self, draft: Draft, updates_df: DataFrame) -> None:
        layer = F.lit(draft.version).cast("long")
        draft.append(self.name, updates_df.withColumn("_layer", layer))
        draft.notes[self._layers] += 1
        if draft.notes[self._layers] > self.max_layers:
            draft.replace(self.name, self.read(draft).withColumn("_layer", layer))
            draft.notes[self._layers] = 1

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the latest row for each key."""
        df = snapshot[self.name]
        columns = [name for name in df.columns if name != "_layer"]
        if snapshot.notes[self._layers] > 1:
            latest = F.max_by(
                F.struct(*(name for name in columns if name not in self.keys)), "_layer"
            )
            df = (
                df.groupBy(*self.keys)
                .agg(latest.alias("latest"))
                .select(*self.keys, "latest.*")
            )
        return df.select(*columns)

    @property
    def _layers(self) -> str:
        return f"layers.{self.name}"

    def _create_if_missing(self, schema: StructType) -> None:
        draft = self.store.draft()
        if self.name not in draft:
            draft.replace(self.name, StoredRows(schema))
            draft.notes[self._layers] = 0
            draft.publish()
