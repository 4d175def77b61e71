"""Per-hospital reports. To avoid skew, the largest hospital's facts are never shuffled to a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.amounts import money_sum, percent, ratio
from wardstar.operators.frames import alias_columns, union_all
from wardstar.operators.joins import (
    Lookup,
    find_hot_keys,
    lookup,
    lookup_all,
    disable_broadcast,
    with_group_aggregates,
)
from wardstar.operators.quantiles import exact_quantiles, with_bin
from wardstar.plans.reports.headline import is_abnormal
from wardstar.plans.reports.rankings import billing_by_names
from wardstar.plans.warehouse.facts import with_month, with_stay
from wardstar.schema import CALENDAR, DOCTOR, FACTS, HOSPITAL, PATIENT, Dimension
from wardstar.sources.scratch import materialize
from wardstar.sources.tables import Tables


def _build_billing_histogram(facts_df: DataFrame) -> DataFrame:
    """Build a billing histogram per `hospital` with per-bin totals. The null bin holds distinct patient and doctor counts."""
    grouping_columns = ["patient_id", "doctor_id", "_bin"]
    bin_aggs = {
        "_count": F.count("*"),
        "total": F.sum("billing_amount"),
        "abnormal": F.count_if(is_abnormal()),
        "stays": F.count("stay_days"),
        "days": F.sum("stay_days"),
    }
    distinct_counts = {
        "patients": F.count("patient_id"),
        "doctors": F.count("doctor_id"),
    }
    return (
        with_bin(facts_df, "billing_amount")
        .groupingSets(
            [["hospital", column] for column in grouping_columns],
            "hospital",
            *grouping_columns,
        )
        .agg(
            *alias_columns(
                {
                    name: F.when(F.grouping("_bin") == 0, agg_expr)
                    for name, agg_expr in bin_aggs.items()
                }
            )
        )
        .groupBy("hospital", "_bin")
        .agg(*alias_columns(distinct_counts | {name: F.sum(name) for name in bin_aggs}))
    )


def build_scorecard(tables: Tables) -> DataFrame:
    """Return each hospital's KPIs, distinct patient and doctor counts, median bill and billing rank.

    One scan of the fact table computes the metrics and locates the median bins; a second reads the exact medians.
    Hospitals that share a name are grouped under their smallest id, so names are not shuffled with the facts.
    """
    hospitals_df = with_group_aggregates(
        tables[HOSPITAL.table],
        ["hospital_name"],
        F.min("hospital_id").alias("hospital"),
    )
    facts_df = tables[FACTS].join(hospitals_df.drop("hospital_name"), "hospital_id")
    histogram_df = materialize(
        _build_billing_histogram(with_stay(facts_df, tables[CALENDAR]))
    )
    metrics_df = histogram_df.groupBy("hospital").agg(
        F.sum("_count").alias("admissions"),
        F.sum("patients").alias("patients"),
        F.sum("doctors").alias("doctors"),
        money_sum("total").alias("total_billing"),
        percent(F.sum("abnormal"), F.sum("_count")).alias("abnormal_pct"),
        ratio(F.sum("days"), F.sum("stays")).alias("avg_stay"),
    )
    medians_df = exact_quantiles(
        facts_df,
        ["hospital"],
        "billing_amount",
        {"median": 0.5},
        histogram_df.dropna(subset="_bin"),
    )
    names_df = tables[HOSPITAL.table].withColumnRenamed("hospital_id", "hospital")
    return (
        metrics_df.join(medians_df, "hospital")
        .join(names_df, "hospital")
        .select(
            "hospital_name",
            "admissions",
            "patients",
            "doctors",
            "total_billing",
            F.col("median").cast("double").alias("median_billing"),
            "abnormal_pct",
            "avg_stay",
            F.rank()
            .over(Window.orderBy(F.desc("total_billing")))
            .alias("billing_rank"),
        )
    )


def top_doctors_by_hospital(tables: Tables, limit: int = 3) -> DataFrame:
    """Return each hospital's top doctors by billing, with their percentage of the hospital's total."""
    doctor_totals_df = materialize(billing_by_names(tables, HOSPITAL, DOCTOR))
    hospital_totals_df = doctor_totals_df.groupBy("hospital_name").agg(
        F.sum("total").alias("hospital_total")
    )
    # Applying a limit directly to row_number() lets Spark keep only each task's top rows before the shuffle.
    doctor_rank = F.row_number().over(
        Window.partitionBy("hospital_name").orderBy(F.desc("total"), "doctor_name")
    )
    top_doctors_df = doctor_totals_df.withColumn("place", doctor_rank).filter(
        F.col("place") <= limit
    )
    return top_doctors_df.join(hospital_totals_df, "hospital_name").select(
        "hospital_name",
        "place",
        "doctor_name",
        F.col("admissions").alias("cases"),
        "total",
        percent("total", "hospital_total").alias("share_pct"),
    )


def _get_canonical_name_ids(
    tables: Tables, dimension: Dimension, output_column: str
) -> DataFrame:
    """Return dimension rows with a non-null name, adding the smallest id for each name as its unique canonical id."""
    canonical_id = F.min(dimension.id_column).over(
        Window.partitionBy(dimension.name_column)
    )
    return (
        tables[dimension.table]
        .dropna(subset=dimension.name_column)
        .withColumn(output_column, canonical_id)
    )


def aggregate_by_hospital_month(tables: Tables) -> DataFrame:
    """Aggregate all facts by hospital and admission month, keeping null hospitals and months as separate groups.

    Dimension members that share a name are grouped under their smallest id, so names are not shuffled with the facts.
    Billing is pre-aggregated map-side, and hot patient and doctor join keys are salted.
    """
    hospitals_df = _get_canonical_name_ids(tables, HOSPITAL, "hospital")
    group_keys = ["hospital", "year_month"]
    facts_df = lookup(
        with_month(tables[FACTS], tables[CALENDAR]), hospitals_df, [HOSPITAL.id_column]
    )
    hot_keys = find_hot_keys(tables[FACTS], [[PATIENT.id_column], [DOCTOR.id_column]])

    def get_distinct_name_ids(dimension: Dimension, output_column: str) -> DataFrame:
        dimension_lookup = Lookup(
            disable_broadcast(
                _get_canonical_name_ids(tables, dimension, output_column)
            ),
            [dimension.id_column],
            "inner",
            salted=True,
        )
        return (
            lookup_all(facts_df, [dimension_lookup], hot_keys)
            .select(*group_keys, output_column)
            .distinct()
        )

    billing_df = facts_df.select(
        *group_keys, F.lit(True).alias("is_fact"), "billing_amount"
    )
    combined_df = union_all(
        [
            billing_df,
            get_distinct_name_ids(PATIENT, "patient"),
            get_distinct_name_ids(DOCTOR, "doctor"),
        ]
    )
    metrics = {
        "admissions": F.count("is_fact"),
        "patient_names": F.count("patient"),
        "doctors": F.count("doctor"),
        "total_billing": money_sum("billing_amount"),
    }
    monthly_df = combined_df.groupBy(*group_keys).agg(*alias_columns(metrics))
    names_df = hospitals_df.select("hospital", "hospital_name")
    return lookup(monthly_df, names_df.distinct(), ["hospital"]).select(
        "hospital_name", "year_month", *metrics
    )
