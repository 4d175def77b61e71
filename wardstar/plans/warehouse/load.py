"""Load admissions: merge dimensions, write facts, check integrity, then commit atomically."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.date_formats import AMBIGUOUS, INFERRED
from wardstar.functions.rules import FILE_RULES, LOAD_RULES, Rule
from wardstar.operators.ordering import number_stored_rows
from wardstar.plans.cleaning.staging import (
    ValidatedRows,
    export_csv,
    validate_rows,
    stage,
)
from wardstar.plans.cleaning.steps import clean
from wardstar.plans.uploads.date_formats import with_inferred_dates
from wardstar.plans.uploads.intake import Intake
from wardstar.plans.warehouse.audit import verify_new_fact_integrity
from wardstar.plans.warehouse.dimensions import merge_days, merge_names, merge_patients
from wardstar.plans.warehouse.facts import find_new_admissions, to_facts
from wardstar.plans.warehouse.tables import create_missing_tables, get_max_ids
from wardstar.schema import DIMENSIONS, FACTS, PATIENT, STAGING
from wardstar.session import run_concurrently
from wardstar.sources.csv_files import RECORD_METADATA_COLUMNS, read_csv_files
from wardstar.sources.scratch import materialize_text, scratch_scope, write_scratch
from wardstar.sources.store import Draft, TableStore
from wardstar.sources.stored_rows import StoredRows

logger = logging.getLogger(__name__)


class LoadMode(StrEnum):
    """Write mode for the fact table. Dimensions are insert-only in every mode."""

    APPEND = "append"
    REPLACE = "replace"
    NEW_ONLY = "new-only"


@dataclass(frozen=True)
class LoadResult:
    """The validation results and written facts of a committed load."""

    screened: ValidatedRows
    facts: DataFrame

    def summary(self) -> DataFrame:
        """Return a single row with the validation counts and the number of facts written."""
        fact_count = self.facts.select(F.count("*")).scalar()
        return self.screened.tally(self.facts.sparkSession).withColumn(
            "facts_written", fact_count
        )


def add_admissions(
    draft: Draft, accepted: StoredRows, mode: LoadMode = LoadMode.APPEND
) -> None:
    """Write validated admissions to a draft: new dimension members first, then facts."""
    create_missing_tables(draft)
    with scratch_scope():
        if mode == LoadMode.NEW_ONLY:
            accepted = write_scratch(
                find_new_admissions(accepted.read(draft.spark), draft)
            )
        admissions = accepted.read(draft.spark)
        max_ids = get_max_ids(draft, FACTS, *(dim.table for dim in DIMENSIONS))
        patient_ids, name_ids, _, numbered_df = run_concurrently(
            draft.spark,
            [
                partial(merge_patients, draft, admissions, max_ids),
                partial(merge_names, draft, admissions, max_ids),
                partial(merge_days, draft, admissions),
                partial(
                    number_stored_rows,
                    draft.spark,
                    accepted,
                    "admission_id",
                    max_ids[FACTS],
                ),
            ],
        )
        # Sort by date so readers can use Parquet statistics for data skipping.
        facts = to_facts(
            numbered_df, name_ids | {PATIENT.table: patient_ids}
        ).sortWithinPartitions("admission_date_id")
        (draft.replace if mode == LoadMode.REPLACE else draft.append)(FACTS, facts)
    verify_new_fact_integrity(draft)


def _load_screened_rows(
    draft: Draft,
    validated: ValidatedRows,
    mode: LoadMode,
    strict: bool,
    *concurrent_jobs: Callable[[], None],
) -> LoadResult:
    if strict:
        validated.require_all_accepted(draft.spark)
    validated.quarantine(draft, replace=mode == LoadMode.REPLACE)
    run_concurrently(
        draft.spark,
        [partial(add_admissions, draft, validated.accepted, mode), *concurrent_jobs],
    )
    draft.publish()
    return LoadResult(validated, draft.added(FACTS))


def load_staging(
    warehouse: TableStore,
    staging_df: DataFrame,
    mode: LoadMode = LoadMode.APPEND,
    strict: bool = False,
    rules: Sequence[Rule] = LOAD_RULES,
) -> LoadResult:
    """Load cleaned rows into a warehouse.

    Invalid rows are quarantined in the `refused_rows` table. If `strict` is set, any invalid row raises
    `RuleViolationError` instead. A failed load leaves the warehouse unchanged.
    """
    draft = warehouse.draft()
    return _load_screened_rows(
        draft, validate_rows(draft, staging_df, rules), mode, strict
    )


def load_raw(
    raw_df: DataFrame,
    location: str,
    mode: LoadMode = LoadMode.APPEND,
    strict: bool = False,
    clean_fn: Callable[[DataFrame], DataFrame] = clean,
    rules: Sequence[Rule] = LOAD_RULES,
) -> LoadResult:
    """Clean and stage raw admissions, then load them into the warehouse at `location`.

    The staging table and its CSV export are committed atomically with the warehouse, so a failure in any step
    propagates to the caller with nothing changed. Otherwise this behaves like `load_staging`.
    """
    draft = TableStore(raw_df.sparkSession, location).draft()
    with scratch_scope():
        validated = stage(draft, clean_fn(raw_df), rules)
    return _load_screened_rows(
        draft, validated, mode, strict, partial(export_csv, draft, draft[STAGING])
    )


def load_csv_files(
    spark: SparkSession,
    source: str,
    location: str,
    mode: LoadMode = LoadMode.APPEND,
    strict: bool = False,
    date_format: str | None = None,
) -> LoadResult:
    """Run `load_raw` on a CSV file or directory. Rows that differ in an extra column are not duplicates.

    If `date_format` is `INFERRED`, log a warning for each file whose day/month order is ambiguous.
    """
    clean_fn = partial(
        clean, position=None, within=RECORD_METADATA_COLUMNS, date_format=date_format
    )
    with scratch_scope():
        raw_df = read_csv_files(spark, source)
        if date_format == INFERRED:
            raw_df = with_inferred_dates(raw_df, "source_file")
            ambiguous_counts = (
                raw_df.filter(F.col("inferred.status") == AMBIGUOUS)
                .groupBy("source_file")
                .count()
            )
            for source_file, record_count in ambiguous_counts.toLocalIterator():
                logger.warning(
                    "%s has %d records with ambiguous dates", source_file, record_count
                )
        # Cleaning scans the records several times, so materialize them to avoid reparsing.
        parsed_df = materialize_text(raw_df.drop("source_file", "record_no"))
        return load_raw(parsed_df, location, mode, strict, clean_fn, FILE_RULES)


def load_upload_table(
    warehouse: TableStore, uploads: DataFrame, ingestion: Intake
) -> DataFrame:
    """Load the uploads not yet in the ingestion log, each atomically, and return the new facts."""
    draft = warehouse.draft()
    with scratch_scope():
        staged_rows = ingestion.stage(draft, uploads)
    run_concurrently(
        draft.spark,
        [
            partial(add_admissions, draft, staged_rows),
            partial(export_csv, draft, draft[STAGING]),
        ],
    )
    draft.publish()
    return draft.added(FACTS)
