"""Incrementally maintained summary tables that let reports avoid a full fact table scan after each load."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.operators.frames import union_all
from wardstar.schema import CALENDAR, FACTS
from wardstar.sources.store import Draft, TableStore
from wardstar.sources.tables import TableFolder


@dataclass(frozen=True)
class Summary:
    """A summary table keyed by hospital and `dated_key`, which `add_dated_key` looks up in the calendar by `date_ids`.

    `figures` aggregates facts, and `merged` re-aggregates summary rows. Facts with dates missing from the calendar
    get a null key and stay grouped by their date IDs, so they can be resolved once a load adds those dates.
    """

    name: str
    date_ids: Sequence[str]
    dated_key: str
    add_dated_key: Callable[[DataFrame, DataFrame], DataFrame]
    figures: Callable[[], Sequence[Column]]
    merged: Callable[[], Sequence[Column]]

    def of(self, facts: DataFrame, calendar: DataFrame) -> DataFrame:
        return self._dated(facts, calendar).groupBy(*self._keys).agg(*self.figures())

    def refresh(self, draft: Draft, tables: TableFolder) -> DataFrame:
        """Refresh the summary table in the draft and return it.

        For a published warehouse, only the facts appended since the last refresh are read. After an
        overwrite load, a repair or a compaction, the summary is fully rebuilt.
        """
        bookmark_key = f"bookmark.{self.name}"
        facts = tables.stored(FACTS)
        calendar = tables[CALENDAR]
        appended = (
            facts.since(draft.notes.get(bookmark_key))
            if tables.is_published(FACTS)
            else None
        )
        summary = self.of((appended or facts).read(draft.spark), calendar)
        if appended:
            existing = draft[self.name]
            is_resolved = F.isnotnull(self.dated_key)
            retried = self._dated(
                existing.filter(~is_resolved).drop(self.dated_key), calendar
            )
            summary = (
                union_all([summary, existing.filter(is_resolved), retried])
                .groupBy(*self._keys)
                .agg(*self.merged())
            )
        draft.notes[bookmark_key] = facts.bookmark
        return draft.replace(self.name, summary).read(draft.spark)

    def publish(self, store: TableStore, tables: TableFolder) -> DataFrame:
        """Refresh the summary and publish it as a new store version."""
        draft = store.draft()
        self.refresh(draft, tables)
        return draft.publish()[self.name]

    @property
    def _keys(self) -> list[str]:
        return ["hospital_id", self.dated_key, *self.date_ids]

    def _dated(self, df: DataFrame, calendar: DataFrame) -> DataFrame:
        unresolved_date_ids = {
            name: F.when(F.isnull(self.dated_key), F.col(name))
            for name in self.date_ids
        }
        return self.add_dated_key(df, calendar).withColumns(unresolved_date_ids)
