"""Billing aggregations and top-N rankings by dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.amounts import money_sum, percent, ratio
from wardstar.operators.ordering import top_rows
from wardstar.schema import (
    CONDITION,
    DOCTOR,
    FACTS,
    HOSPITAL,
    INSURER,
    MEDICATION,
    PATIENT,
    Dimension,
)
from wardstar.sources.tables import Tables


def billing_by_id(facts: DataFrame, *keys: str) -> DataFrame:
    return facts.groupBy(*keys).agg(
        F.count("*").alias("admissions"), F.sum("billing_amount").alias("total")
    )


def billing_by_member(tables: Tables, dimension: Dimension) -> DataFrame:
    """Return the dimension members that have facts, with their `admissions` and `total` billing."""
    return billing_by_id(tables[FACTS], dimension.id_column).join(
        tables[dimension.table], dimension.id_column
    )


def roll_up_billing(billing: DataFrame, *keys: Column | str) -> DataFrame:
    """Re-aggregate `admissions` and `total` at a coarser grain."""
    return billing.groupBy(*keys).agg(
        F.sum("admissions").alias("admissions"), money_sum("total").alias("total")
    )


def billing_by_names(tables: Tables, *dimensions: Dimension) -> DataFrame:
    """Aggregate `admissions` and `total` for each combination of member names that has facts."""
    billing = billing_by_id(
        tables[FACTS], *(dimension.id_column for dimension in dimensions)
    )
    for dimension in dimensions:
        billing = billing.join(tables[dimension.table], dimension.id_column)
    return roll_up_billing(
        billing, *(dimension.name_column for dimension in dimensions)
    )


def top_names(member_billing: DataFrame, name_column: str, limit: int) -> DataFrame:
    """Return the top names by billing, summing members that share a name and breaking ties by ascending name."""
    return top_rows(
        roll_up_billing(member_billing, name_column),
        [F.desc("total"), name_column],
        limit,
    )


def _top_by_dimension(tables: Tables, dimension: Dimension, limit: int) -> DataFrame:
    return top_names(billing_by_member(tables, dimension), dimension.name_column, limit)


def top_hospitals(tables: Tables, limit: int = 5) -> DataFrame:
    return _top_by_dimension(tables, HOSPITAL, limit).drop("admissions")


def top_medications(tables: Tables, limit: int = 10) -> DataFrame:
    return _top_by_dimension(tables, MEDICATION, limit).drop("admissions")


def top_doctors(tables: Tables, limit: int = 10) -> DataFrame:
    return _top_by_dimension(tables, DOCTOR, limit).withColumnRenamed(
        "admissions", "cases"
    )


def top_patients(tables: Tables, limit: int = 10) -> DataFrame:
    return _top_by_dimension(tables, PATIENT, limit)


def insurer_shares(tables: Tables) -> DataFrame:
    """Return each insurer's total billing, percentage of all insured billing, and rank."""
    rank_window = Window.orderBy(F.desc("total"), "provider_name")
    market_total = F.sum("total").over(
        rank_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return roll_up_billing(billing_by_member(tables, INSURER), "provider_name").select(
        "provider_name",
        "total",
        percent("total", market_total).alias("share_pct"),
        F.row_number().over(rank_window).alias("place"),
    )


def medication_mix(tables: Tables) -> DataFrame:
    """Compute each medication's share within each condition, and the lift over its share of all admissions."""
    pairs = billing_by_names(tables, CONDITION, MEDICATION)
    total_admissions = pairs.select(F.sum("admissions")).scalar()
    share = percent(
        "admissions", F.sum("admissions").over(Window.partitionBy("condition_name"))
    )
    overall_share = percent(
        F.sum("admissions").over(Window.partitionBy("medication_name")),
        total_admissions,
    )
    return pairs.withColumns({"share_pct": share, "lift": ratio(share, overall_share)})
