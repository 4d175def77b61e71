"""Warehouse jobs that read from a directory of tables.

The input directory is read-only. Jobs that modify the warehouse commit to `output_dir` (a new directory
by default), which is initialized from the input tables unless it already contains a warehouse.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.errors import RuleViolationError, ConfigurationError
from wardstar.functions.date_formats import INFERRED
from wardstar.functions.dates import stay_days
from wardstar.functions.rules import INITIAL_LOAD_RULES, violates_any
from wardstar.operators.frames import alias_columns, union_all
from wardstar.plans.reports.hospitals import aggregate_by_hospital_month
from wardstar.plans.uploads.intake import Intake
from wardstar.plans.warehouse import audit, maintenance
from wardstar.plans.warehouse.backfill import Backfill
from wardstar.plans.warehouse.dimensions import (
    ids_by_key,
    merge_days,
    merge_names,
    merge_patients,
)
from wardstar.plans.warehouse.facts import to_admissions, to_facts
from wardstar.plans.warehouse.load import (
    LoadMode,
    load_raw,
    load_staging,
    load_upload_table,
)
from wardstar.plans.warehouse.preview import preview_table_growth
from wardstar.plans.warehouse.tables import get_max_ids, open_warehouse
from wardstar.schema import (
    BRANCH_TABLES,
    CALENDAR,
    DIMENSIONS,
    FACTS,
    NAME_DIMENSIONS,
    PATIENT,
    RAW,
    REGIONAL_UPLOADS,
    STAGING,
)
from wardstar.sources.store import Draft, Snapshot, open_output_store
from wardstar.sources.tables import TableFolder

logger = logging.getLogger(__name__)

WIDE_ADMISSIONS = "admissions_wide"
REGIONAL_INGESTION = Intake("regional_upload_log", "regional_upload_faults", INFERRED)


def end_to_end_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean, stage and load all raw rows, then return the warehouse aggregated by hospital and month."""
    warehouse = open_warehouse(spark, data_dir, output_dir)
    load_raw(TableFolder(spark, data_dir)[RAW], warehouse.location)
    return aggregate_by_hospital_month(warehouse.snapshot())


def star_first_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a new warehouse from the complete staging rows and return the size of each table."""
    warehouse = open_output_store(spark, output_dir)
    if FACTS in TableFolder(spark, warehouse.location):
        raise ConfigurationError(
            f"{warehouse.location} holds a warehouse already; append to it, or replace its facts"
        )
    load_staging(
        warehouse, TableFolder(spark, data_dir)[STAGING], rules=INITIAL_LOAD_RULES
    )
    return audit.table_sizes(warehouse.snapshot())


def star_load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run an append of the staging table and return the number of rows it would add to each table."""
    tables = TableFolder(spark, data_dir)
    return preview_table_growth(tables[STAGING], tables)


def _load_and_read_back(
    spark: SparkSession, data_dir: str, output_dir: str | None, mode: LoadMode
) -> DataFrame:
    warehouse = open_warehouse(spark, data_dir, output_dir)
    result = load_staging(warehouse, TableFolder(spark, data_dir)[STAGING], mode)
    return to_admissions(result.facts, warehouse.snapshot())


def star_load_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append a fact for every valid staging row and return the new facts as admissions."""
    return _load_and_read_back(spark, data_dir, output_dir, LoadMode.APPEND)


def fact_merge_new_only(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert and return the distinct staged admissions that are not already in the warehouse."""
    return _load_and_read_back(spark, data_dir, output_dir, LoadMode.NEW_ONLY)


def regional_uploads_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each regional upload using its inferred date formats and return the new facts as admissions.

    `regional_upload_log` records why a file was rejected, and the `ambiguous_dates` count for each loaded file.
    """
    warehouse = open_warehouse(spark, data_dir, output_dir)
    facts = load_upload_table(
        warehouse, TableFolder(spark, data_dir)[REGIONAL_UPLOADS], REGIONAL_INGESTION
    )
    return to_admissions(facts, warehouse.snapshot())


def star_load_replace(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the facts from staging twice and return the table sizes after each run to show idempotency."""
    warehouse = open_warehouse(spark, data_dir, output_dir)
    run_sizes = []
    for run_no in (1, 2):
        load_staging(warehouse, TableFolder(spark, data_dir)[STAGING], LoadMode.REPLACE)
        run_sizes.append(
            audit.table_sizes(warehouse.snapshot()).withColumn("run_no", F.lit(run_no))
        )
    return union_all(run_sizes).select(
        "run_no", "table_name", "row_count", "total_billing"
    )


def _build_attempt_report(
    attempt: int, status: str, before: Snapshot, after: Snapshot
) -> DataFrame:
    counts = [
        audit.table_sizes(snapshot).select("table_name", F.col("row_count").alias(name))
        for name, snapshot in (("rows_before", before), ("rows_after", after))
    ]
    outcome_columns = alias_columns(
        {"attempt": attempt, "table_name": F.col("table_name"), "status": status}
    )
    return (
        counts[0]
        .join(counts[1], "table_name")
        .select(*outcome_columns, "rows_before", "rows_after")
    )


def star_load_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the entire staging table atomically, retrying with only the valid rows if validation fails.

    Return each table's committed row count before and after each attempt. Rule violations are logged.
    """
    warehouse = open_warehouse(spark, data_dir, output_dir)
    staging_df = TableFolder(spark, data_dir)[STAGING]
    reports = []
    for attempt, df in enumerate(
        (staging_df, staging_df.filter(~violates_any())), start=1
    ):
        before = warehouse.snapshot()
        try:
            load_staging(warehouse, df, strict=True)
        except RuleViolationError as error:
            logger.warning("attempt %d was rolled back: %s", attempt, error)
            reports.append(
                _build_attempt_report(
                    attempt, "rolled_back", before, warehouse.snapshot()
                )
            )
        else:
            reports.append(
                _build_attempt_report(
                    attempt, "committed", before, warehouse.snapshot()
                )
            )
            break
    return union_all(reports)


def batch_backfill_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the raw batches with a simulated interruption and return the load log.

    The first run commits one wave of batches, then stops after cleaning and writing the next without
    committing it. A second run, which shares no in-memory state with the first, completes the backfill.
    """
    warehouse = open_warehouse(spark, data_dir, output_dir)
    raw_df = TableFolder(spark, data_dir)[RAW]
    interrupted_run = Backfill(warehouse, raw_df)
    for step, wave in zip(
        (interrupted_run.load, interrupted_run.begin), interrupted_run.plan(waves=2)
    ):
        step(wave)
    return Backfill(warehouse, raw_df).run()


def _flag_new_rows(draft: Draft, table: str) -> DataFrame:
    existing_df = draft.base[table].withColumn("is_new", F.lit(False))
    return existing_df.unionByName(draft.added(table).withColumn("is_new", F.lit(True)))


def dim_patient_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new patients from staging and return the full dimension with new rows flagged."""
    draft = open_warehouse(spark, data_dir, output_dir).draft()
    merge_patients(
        draft, TableFolder(spark, data_dir)[STAGING], get_max_ids(draft, PATIENT.table)
    )
    draft.publish()
    return _flag_new_rows(draft, PATIENT.table)


def name_dims_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new doctors, hospitals, insurers, conditions and medications, and return all dimension members."""
    draft = open_warehouse(spark, data_dir, output_dir).draft()
    max_ids = get_max_ids(draft, *(dimension.table for dimension in NAME_DIMENSIONS))
    merge_names(draft, TableFolder(spark, data_dir)[STAGING], max_ids)
    draft.publish()
    return union_all(
        _flag_new_rows(draft, dimension.table).select(
            F.lit(dimension.table).alias("table_name"),
            F.col(dimension.name_column).alias("member_name"),
            F.col(dimension.id_column).alias("member_id"),
            "is_new",
        )
        for dimension in NAME_DIMENSIONS
    )


def dim_date_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new dates from staging and return the full date dimension with new rows flagged."""
    draft = open_warehouse(spark, data_dir, output_dir).draft()
    merge_days(draft, TableFolder(spark, data_dir)[STAGING])
    draft.publish()
    return _flag_new_rows(draft, CALENDAR)


def fact_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map staging rows to facts by looking up surrogate keys in the existing dimensions, without writing."""
    tables = TableFolder(spark, data_dir)
    return to_facts(
        tables[STAGING],
        {dim.table: ids_by_key(dim, tables[dim.table]) for dim in DIMENSIONS},
    )


def admissions_wide_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the warehouse as one denormalized table for tools that do not support joins."""
    tables = TableFolder(spark, data_dir)
    wide_df = to_admissions(tables[FACTS], tables).withColumn("stay_days", stay_days())
    return open_output_store(spark, output_dir).replace_tables(
        {WIDE_ADMISSIONS: wide_df}
    )[WIDE_ADMISSIONS]


def warehouse_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row count and maximum id. Missing or unreadable tables are reported as empty."""
    return audit.status(spark, TableFolder(spark, data_dir))


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report referential integrity for each fact foreign key, including the billing total of unresolved rows."""
    tables = TableFolder(spark, data_dir)
    return audit.audit_foreign_keys(tables[FACTS], tables)


def warehouse_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key, uniqueness, not-null, length and date consistency violations per table and rule."""
    return audit.audit_constraints(TableFolder(spark, data_dir))


def branch_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a branch site's tables for constraint violations that would block their migration."""
    tables = TableFolder(spark, data_dir)
    return audit.audit_constraints(
        {table: tables[name] for table, name in BRANCH_TABLES.items()}
    )


def fact_history_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the facts into monthly partitions and read them back with the partition column."""
    return maintenance.facts_by_month(
        maintenance.compact_facts(open_warehouse(spark, data_dir, output_dir))
    )


def repeated_facts_purge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the facts and return each removed row with the id of the surviving fact."""
    return maintenance.deduplicate_facts(open_warehouse(spark, data_dir, output_dir))


def dim_patient_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate patients by natural key and return each removed row with its count of reassigned facts."""
    return maintenance.deduplicate_patients(open_warehouse(spark, data_dir, output_dir))
