"""Deduplicate tables after repeated loads and compact small files. Each operation is atomic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.amounts import zero_if_null
from wardstar.operators.copies import with_original_id
from wardstar.operators.joins import lookup
from wardstar.plans.warehouse.facts import with_month
from wardstar.plans.warehouse.tables import get_max_ids
from wardstar.schema import CALENDAR, FACTS, PATIENT, WAREHOUSE_SCHEMAS
from wardstar.sources.store import Draft, Snapshot, TableStore
from wardstar.sources.stored_rows import StoredRows

FACTS_BY_MONTH = "facts_by_month"


def _remove_duplicates(draft: Draft, table: str) -> DataFrame:
    """Keep the lowest id among otherwise identical rows and move the duplicates to `removed_<table>`."""
    # Record the id high-water mark first so the ids of removed rows are never reused.
    get_max_ids(draft, table)
    id_column, *value_columns = WAREHOUSE_SCHEMAS[table].names
    flagged_df = with_original_id(draft[table], value_columns, id_column, "kept_id")
    dedup_status = F.when(F.isnull("kept_id"), "kept").otherwise("removed")
    unique_rows, duplicate_rows = draft.split(
        table, flagged_df, dedup_status, ("kept", "removed")
    )
    draft.replace(table, unique_rows.keeping([id_column, *value_columns]))
    return draft.append(f"removed_{table}", duplicate_rows).read(draft.spark)


def deduplicate_facts(warehouse: TableStore) -> DataFrame:
    """Remove and return facts that match an earlier fact on every column except the id."""
    draft = warehouse.draft()
    duplicates = _remove_duplicates(draft, FACTS)
    draft.publish()
    return duplicates.select("admission_id", "kept_id", "billing_amount")


def deduplicate_patients(warehouse: TableStore) -> DataFrame:
    """Deduplicate patients by natural key, reassign facts to the surviving rows, and return the removed rows."""
    draft = warehouse.draft()
    facts = draft[FACTS]
    duplicates = _remove_duplicates(draft, PATIENT.table).select(
        "patient_id", "kept_id"
    )
    if not duplicates.isEmpty():
        joined_df = lookup(facts, duplicates, ["patient_id"], salted=True)
        draft.replace(
            FACTS,
            joined_df.withColumn(
                "patient_id", F.coalesce("kept_id", "patient_id")
            ).drop("kept_id"),
        )
        draft.publish()
    fact_counts = facts.groupBy("patient_id").count()
    return duplicates.join(fact_counts, "patient_id", "left").select(
        "patient_id", "kept_id", zero_if_null("count").alias("facts_moved")
    )


def _partition_by_month(draft: Draft) -> None:
    """Rewrite the fact table partitioned by admission month.

    Adaptive query execution splits large partitions and coalesces small ones, so the number of files per
    month scales with its data volume.
    """
    folder = draft.attach(FACTS_BY_MONTH)
    monthly_df = with_month(draft[FACTS], draft[CALENDAR]).hint(
        "rebalance", "year_month"
    )
    monthly_df.sortWithinPartitions(
        "year_month", "admission_date_id"
    ).write.partitionBy("year_month").parquet(folder)
    draft.replace(FACTS, StoredRows(draft.stored[FACTS].schema, (folder,)))


def facts_by_month(snapshot: Snapshot) -> DataFrame:
    """Return all facts with a `year_month` column. Filtering on it prunes partitions of the compacted facts."""
    stored_facts = snapshot.stored[FACTS]
    folder = snapshot.attachments.get(FACTS_BY_MONTH)
    appended_rows = stored_facts.since(folder)
    uncompacted_df = with_month(
        (appended_rows or stored_facts).read(snapshot.spark), snapshot[CALENDAR]
    )
    return (
        snapshot.spark.read.schema(uncompacted_df.schema)
        .parquet(folder)
        .unionByName(uncompacted_df)
        if appended_rows
        else uncompacted_df
    )


def compact_facts(warehouse: TableStore) -> Snapshot:
    """Compact the fact table's files into monthly partitions without changing any rows."""
    draft = warehouse.draft()
    _partition_by_month(draft)
    return draft.publish()


def compact(warehouse: TableStore, max_folders: int = 32) -> list[str]:
    """Compact tables fragmented across more than `max_folders` directories and return their names."""
    draft = warehouse.draft()
    fragmented_tables = [
        name
        for name, stored_rows in draft.stored.items()
        if len(stored_rows.folders) > max_folders
    ]
    for name in fragmented_tables:
        if name == FACTS:
            _partition_by_month(draft)
        else:
            draft.replace(name, draft[name].hint("rebalance"))
    if fragmented_tables:
        draft.publish()
    return fragmented_tables
