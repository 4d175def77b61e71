"""Headline KPIs. They derive from additive totals, so they can also be maintained incrementally."""

from __future__ import annotations

from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.amounts import money_sum, percent, ratio, zero_if_null
from wardstar.operators.frames import alias_columns
from wardstar.plans.reports.rankings import top_names
from wardstar.plans.reports.summaries import Summary
from wardstar.plans.warehouse.facts import with_stay
from wardstar.schema import ABNORMAL, CALENDAR, DATE_IDS, FACTS, HOSPITAL, TOTAL_AMOUNT
from wardstar.sources.store import TableStore
from wardstar.sources.tables import TableFolder, Tables

EXECUTIVE_REPORT = "executive_report"
KPI_TOTALS = ("dated_facts", "dated_billing", "abnormal_facts", "days_stayed")


def is_abnormal() -> Column:
    return F.col("test_results") == ABNORMAL


def as_totals(facts_df: DataFrame) -> DataFrame:
    """Add `admissions`, `total` and `abnormal` columns so each fact can be treated as a pre-aggregated row."""
    abnormal_flag = F.when(is_abnormal(), 1).otherwise(0)
    return facts_df.withColumns(
        {
            "admissions": F.lit(1),
            "total": F.col("billing_amount"),
            "abnormal": abnormal_flag,
        }
    )


def kpi_totals() -> list[Column]:
    """Return the `KPI_TOTALS` aggregates over pre-aggregated rows with `stay_days`. A dated fact has both dates."""
    is_dated = F.isnotnull("stay_days")
    return [
        zero_if_null(F.sum(F.when(is_dated, F.col("admissions")))).alias("dated_facts"),
        money_sum(F.when(is_dated, F.col("total"))).alias("dated_billing"),
        F.sum("abnormal").alias("abnormal_facts"),
        F.sum(F.col("stay_days") * F.col("admissions")).alias("days_stayed"),
    ]


def merged_totals(*names: str) -> list[Column]:
    """Return sum expressions for the given total columns, preserving their names and types."""
    return [
        (money_sum if name in ("total", "dated_billing") else F.sum)(name).alias(name)
        for name in names
    ]


def derive_kpis() -> list[Column]:
    """Return the four KPI columns. The abnormal rate divides all abnormal facts, dated or not, by the dated count."""
    return [
        F.col("dated_facts").alias("total_records"),
        F.when(F.col("dated_facts") > 0, F.col("dated_billing"))
        .cast(TOTAL_AMOUNT)
        .alias("total_billing"),
        percent("abnormal_facts", "dated_facts").alias("abnormal_rate"),
        ratio("days_stayed", "dated_facts").alias("avg_stay"),
    ]


def compute_kpis(tables: Tables) -> DataFrame:
    """Compute admissions, billing, abnormal rate and average length of stay in one scan of the fact table."""
    return (
        as_totals(with_stay(tables[FACTS], tables[CALENDAR]))
        .agg(*kpi_totals())
        .select(*derive_kpis())
    )


def _fact_totals() -> list[Column]:
    counts = {"admissions": F.count("*"), "abnormal": F.count_if(is_abnormal())}
    return alias_columns(counts | {"total": money_sum("billing_amount")})


TOTALS_BY_STAY = Summary(
    name="totals_by_hospital_and_stay",
    date_ids=tuple(DATE_IDS.values()),
    dated_key="stay_days",
    add_dated_key=with_stay,
    figures=_fact_totals,
    merged=partial(merged_totals, "admissions", "abnormal", "total"),
)


def _build_executive_report(
    totals_df: DataFrame, hospitals_df: DataFrame, limit: int
) -> DataFrame:
    display_struct = F.struct(
        "total_records",
        (F.col("total_billing") * F.lit(Decimal("0.000001")))
        .cast("decimal(18,2)")
        .alias("billing_millions"),
        F.col("abnormal_rate").cast("decimal(18,1)").alias("abnormal_pct"),
        F.col("avg_stay").cast("decimal(18,1)").alias("avg_stay_days"),
    )
    kpi_subquery = (
        totals_df.agg(*kpi_totals())
        .select(*derive_kpis())
        .select(display_struct)
        .scalar()
    )
    ranked_df = top_names(
        totals_df.join(hospitals_df, "hospital_id"), "hospital_name", limit
    ).withColumn("figures", kpi_subquery)
    return ranked_df.select(
        "place", "hospital_name", F.col("total").alias("hospital_total"), "figures.*"
    )


def publish_executive_report(
    tables: TableFolder, target: TableStore, limit: int = 5
) -> DataFrame:
    """Publish the top hospitals by billing, with the overall KPIs on each row at display precision."""
    draft = target.draft()
    totals_df = TOTALS_BY_STAY.refresh(draft, tables)
    draft.replace(
        EXECUTIVE_REPORT,
        _build_executive_report(totals_df, tables[HOSPITAL.table], limit),
    )
    return draft.publish()[EXECUTIVE_REPORT]
