"""Streaming metrics by month, day and hospital. Each aggregation keeps one small row of state per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.amounts import nan_to_null
from wardstar.functions.dates import is_unparseable_date, parse_iso_date
from wardstar.functions.rules import NOT_NULL_RULES, violates_any
from wardstar.plans.reports.headline import (
    KPI_TOTALS,
    TOTALS_BY_STAY,
    as_totals,
    kpi_totals,
    derive_kpis,
    merged_totals,
)
from wardstar.plans.warehouse.facts import with_stay
from wardstar.schema import CALENDAR, FACTS, HOSPITAL
from wardstar.sources.store import TableStore
from wardstar.sources.tables import TableFolder
from wardstar.streaming.keyed_table import KeyedTable
from wardstar.streaming.running import StateSize, run_available_now


def _open_small_table(store: TableStore, name: str, key: str) -> KeyedTable:
    """Open a keyed table small enough to compact after every upsert, so it can be read like any other table."""
    return KeyedTable(store, name, [key], max_layers=1, state=StateSize.SMALL)


def track_monthly_admissions(
    raw_df: DataFrame, store: TableStore, late_after_days: int = 90
) -> DataFrame:
    """Count total and late-arriving admissions per month. A late record updates its month of admission."""
    admission_date = parse_iso_date("date_of_admission")
    is_late = F.datediff(F.to_date("received_at"), admission_date) > late_after_days
    monthly_df = (
        raw_df.filter(admission_date.isNotNull())
        .groupBy(F.date_format(admission_date, "yyyy-MM").alias("year_month"))
        .agg(
            F.count("*").alias("admissions"),
            F.count_if(is_late).alias("late_admissions"),
        )
    )
    return _open_small_table(store, "monthly_admissions", "year_month").follow(
        monthly_df
    )


def track_daily_quality(
    raw_df: DataFrame, store: TableStore, alert_pct: int = 5
) -> DataFrame:
    """Count quality issues by received date, alerting if over `alert_pct` percent of records have a negative amount."""
    has_invalid_date = is_unparseable_date("date_of_admission") | is_unparseable_date(
        "discharge_date"
    )
    daily_df = raw_df.groupBy(F.to_date("received_at").alias("received_day")).agg(
        F.count("*").alias("records"),
        F.count_if(nan_to_null("billing_amount") < 0).alias("negative_amounts"),
        F.count_if(violates_any(NOT_NULL_RULES)).alias("missing_required"),
        F.count_if(F.col("hospital").contains(",")).alias("comma_hospitals"),
        F.count_if(has_invalid_date).alias("unreadable_dates"),
    )
    flagged_df = daily_df.withColumn(
        "alert", F.col("negative_amounts") * 100 > F.col("records") * alert_pct
    )
    return _open_small_table(store, "daily_quality", "received_day").follow(flagged_df)


def _stream_kpis_from_files(tables: TableFolder, store: TableStore) -> DataFrame:
    dated_facts_df = as_totals(
        with_stay(tables.stream(FACTS), tables[CALENDAR], "inner")
    )
    totals_df = dated_facts_df.groupBy("hospital_id").agg(*kpi_totals())
    return _open_small_table(store, "dated_totals_by_hospital", "hospital_id").follow(
        totals_df
    )


def _stream_kpis_from_versions(tables: TableFolder, store: TableStore) -> DataFrame:
    def refresh_totals(_manifests_df: DataFrame, _batch_id: int) -> None:
        TOTALS_BY_STAY.publish(store, TableFolder(store.spark, tables.folder))

    writer = tables.stream_publications().writeStream.foreachBatch(refresh_totals)
    run_available_now(
        store.spark, writer, f"{store.location}/checkpoints/{TOTALS_BY_STAY.name}"
    )
    return (
        store.snapshot()[TOTALS_BY_STAY.name]
        .dropna(subset="stay_days")
        .groupBy("hospital_id")
        .agg(*kpi_totals())
    )


def track_hospital_kpis(tables: TableFolder, store: TableStore) -> DataFrame:
    """Compute per-hospital KPIs over the facts whose dates match the calendar dimension.

    Fact files are streamed directly, except in a published warehouse, where they may be uncommitted or rewritten.
    There, the manifests are streamed instead to identify new facts. Totals are aggregated by hospital ID before
    names are joined in, so the largest hospital does not become a hot join key.
    """
    stream_totals = (
        _stream_kpis_from_versions
        if tables.is_published(FACTS)
        else _stream_kpis_from_files
    )
    return (
        stream_totals(tables, store)
        .join(tables[HOSPITAL.table], "hospital_id", "left")
        .groupBy("hospital_name")
        .agg(*merged_totals(*KPI_TOTALS))
        .select("hospital_name", *derive_kpis())
        .withColumnRenamed("abnormal_rate", "abnormal_pct")
    )
