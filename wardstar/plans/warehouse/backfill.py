"""Backfill raw batches in a run that can be interrupted and resumed at any point.

The load log is published atomically with the warehouse tables, so it lists exactly the batches visible
to readers and is the only checkpoint needed to resume.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.operators.joins import lookup
from wardstar.plans.cleaning.staging import ValidatedRows, validate_rows
from wardstar.plans.cleaning.steps import clean
from wardstar.plans.warehouse.load import add_admissions
from wardstar.session import run_concurrently
from wardstar.sources.store import Draft, TableStore
from wardstar.sources.tables import Tables, create_local_df

LOAD_LOG = "load_log"
LOG_SCHEMA = (
    "batch_id long, raw_rows long, repeats long, bad_dates long, refused long, "
    "facts_loaded long, billing_loaded decimal(22,2)"
)


class BatchGroup(NamedTuple):
    """An inclusive range of batches that are published together."""

    first_batch_id: int
    last_batch_id: int


def _filter_unprocessed_batches(raw: DataFrame, log: DataFrame) -> DataFrame:
    return lookup(raw, log.select("batch_id"), ["batch_id"], "anti", salted=True)


class Backfill:
    """Load each `batch_id` in the raw data exactly once, deduplicating within each batch."""

    def __init__(self, warehouse: TableStore, raw: DataFrame):
        self.warehouse = warehouse
        self.raw = raw

    def log(self) -> DataFrame:
        return self._log_of(self.warehouse.snapshot())

    def plan(self, waves: int) -> list[BatchGroup]:
        """Split the unprocessed batches into at most `waves` id ranges with similar row counts.

        Range filters let each batch group skip files and row groups that contain only other batches.
        """
        percentiles = [i / waves for i in range(1, waves + 1)]
        aggs = (
            F.min("batch_id"),
            F.percentile_approx("batch_id", percentiles),
            F.max("batch_id"),
        )
        min_id, split_points, max_id = (
            _filter_unprocessed_batches(self.raw, self.log()).agg(*aggs).first()
        )
        if min_id is None:
            return []
        bounds = {
            min_id - 1,
            *(min(max(point, min_id), max_id - 1) for point in split_points[:-1]),
            max_id,
        }
        return [
            BatchGroup(previous_end + 1, end)
            for previous_end, end in pairwise(sorted(bounds))
        ]

    def begin(self, group: BatchGroup) -> tuple[Draft, ValidatedRows]:
        """Clean and validate a group's unprocessed batches and write them to an unpublished draft."""
        draft = self.warehouse.draft()
        rows = _filter_unprocessed_batches(
            self.raw.filter(F.col("batch_id").between(*group)), self._log_of(draft)
        )
        validated = validate_rows(draft, clean(rows, within=["batch_id"]))
        validated.quarantine(draft)
        return draft, validated

    def load(self, group: BatchGroup) -> None:
        """Atomically publish a group's facts, dimension members, quarantined rows and log entries."""
        draft, validated = self.begin(group)
        batch_stats = validated.tally(draft.spark, "batch_id")
        log_entries = batch_stats.withColumnsRenamed(
            {"accepted": "facts_loaded", "billing": "billing_loaded"}
        )
        writes = partial(add_admissions, draft, validated.accepted), partial(
            draft.append, LOAD_LOG, log_entries
        )
        run_concurrently(draft.spark, writes)
        draft.publish()

    def run(self, waves: int = 1) -> DataFrame:
        """Load all unprocessed batches and return the full log. An interruption loses at most one group's work."""
        for group in self.plan(waves):
            self.load(group)
        return self.log()

    def _log_of(self, tables: Tables) -> DataFrame:
        return (
            tables[LOAD_LOG]
            if LOAD_LOG in tables
            else create_local_df(self.warehouse.spark, [], LOG_SCHEMA)
        )
