"""Reports on patient demographics, conditions and billing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.amounts import money_sum, percent, ratio
from wardstar.operators.joins import lookup
from wardstar.operators.ordering import with_global_row_number
from wardstar.operators.quantiles import exact_quantiles
from wardstar.plans.reports.headline import is_abnormal
from wardstar.plans.reports.rankings import roll_up_billing
from wardstar.plans.warehouse.facts import with_stay
from wardstar.schema import CALENDAR, CONDITION, FACTS
from wardstar.sources.scratch import materialize
from wardstar.sources.tables import Tables


def age_and_gender_groups(
    patient_billing: DataFrame, band_years: int = 10
) -> DataFrame:
    """Aggregate patient billing (see `billing_by_member`) by gender and age bands of width `band_years`."""
    age_from = (F.floor(F.col("age") / band_years) * band_years).cast("int")
    return roll_up_billing(patient_billing, age_from.alias("age_from"), "gender")


def value_deciles(patient_billing: DataFrame) -> DataFrame:
    """Group patient names into deciles by descending billing, with each decile's cumulative share."""
    ranked = with_global_row_number(
        roll_up_billing(patient_billing, "patient_name"),
        [F.desc("total"), "patient_name"],
        "place",
    )
    decile = (
        F.call_function("div", (F.col("place") - 1) * 10, F.lit(max(ranked.count(), 1)))
        + 1
    )
    deciles = ranked.groupBy(decile.cast("int").alias("decile")).agg(
        F.count("*").alias("patient_names"),
        F.count_if(F.col("admissions") > 1).alias("repeat_names"),
        F.sum("admissions").alias("admissions"),
        money_sum("total").alias("total"),
    )
    running_window = Window.orderBy("decile")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return deciles.withColumn(
        "cumulative_pct",
        percent(F.sum("total").over(running_window), F.sum("total").over(total_window)),
    )


def stays_by_condition(tables: Tables) -> DataFrame:
    """Compute length-of-stay statistics and the abnormal result rate per condition and admission type.

    Stays are whole days, so the facts are pre-aggregated into a histogram that yields exact percentiles.
    """
    histogram = (
        with_stay(tables[FACTS], tables[CALENDAR])
        .groupBy("condition_id", "admission_type", "stay_days")
        .agg(F.count("*").alias("facts"), F.count_if(is_abnormal()).alias("abnormal"))
        .join(tables[CONDITION.table], "condition_id", "left")
    )
    frequency = F.col("facts")
    stay_days = F.col("stay_days")
    percentiles = F.percentile(stay_days, [0.5, 0.9], frequency)
    return histogram.groupBy("condition_name", "admission_type").agg(
        F.sum(frequency).alias("admissions"),
        percent(F.sum("abnormal"), F.sum(frequency)).alias("abnormal_pct"),
        ratio(
            F.sum(stay_days * frequency),
            F.sum(F.when(stay_days.isNotNull(), frequency)),
        ).alias("avg_stay"),
        percentiles[0].alias("median_stay"),
        percentiles[1].alias("p90_stay"),
    )


def find_billing_outliers(facts: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return bills above their condition's upper fence, Q3 + `iqr_multiplier` * IQR."""
    quartiles = exact_quantiles(
        facts, ["condition_id"], "billing_amount", {"q1": 0.25, "q3": 0.75}
    )
    upper_fence = F.col("q3") + iqr_multiplier * (F.col("q3") - F.col("q1"))
    fences = materialize(
        quartiles.select("condition_id", upper_fence.alias("upper_fence"))
    )
    return (
        lookup(facts, fences, ["condition_id"], "inner", nulls_match=True)
        .filter(F.col("billing_amount") > F.col("upper_fence"))
        .select(
            "admission_id",
            "condition_id",
            "billing_amount",
            F.col("upper_fence").cast("double"),
        )
    )
