"""Reports on the impact of cleaning rules, for review before a load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.amounts import nan_to_null, zero_if_null
from wardstar.functions.names import (
    clean_hospital_name,
    clean_person_name,
    hospital_match_key,
)
from wardstar.operators.frames import union_all
from wardstar.operators.joins import Lookup, lookup_all
from wardstar.plans.warehouse.dimensions import ids_by_key
from wardstar.schema import HOSPITAL


def sign_correction_by_insurer(raw: DataFrame) -> DataFrame:
    """Aggregate each insurer's billing before and after negative amounts are made positive."""
    amount = nan_to_null("billing_amount")
    return raw.groupBy("insurance_provider").agg(
        F.count(amount).alias("amounts"),
        F.count_if(amount < 0).alias("negatives"),
        zero_if_null(F.sum(amount)).alias("raw_total"),
        zero_if_null(F.sum(F.abs(amount))).alias("corrected_total"),
        zero_if_null(F.sum(F.when(amount < 0, -amount))).alias("negative_total"),
    )


def _compute_rule_impact(
    raw: DataFrame, column: str, cleaned_value: Column, is_empty: Column
) -> DataFrame:
    # Group first so that each distinct value is cleaned only once.
    value_counts = (
        raw.dropna(subset=column)
        .groupBy(column)
        .count()
        .withColumn("cleaned", cleaned_value)
    )
    cleaned_counts = value_counts.groupBy("cleaned").agg(
        F.sum("count").alias("rows"),
        F.sum(F.when(F.col("cleaned") != F.col(column), F.col("count"))).alias(
            "changed"
        ),
        F.count("*").alias("spellings"),
    )
    return cleaned_counts.agg(
        F.lit(column).alias("column_name"),
        zero_if_null(F.sum("changed")).alias("changed_rows"),
        zero_if_null(F.sum(F.when(is_empty, F.col("rows")))).alias("emptied_rows"),
        zero_if_null(F.sum("spellings")).alias("distinct_before"),
        F.count("*").alias("distinct_after"),
    )


def impact_by_column(raw: DataFrame) -> DataFrame:
    """Count changed rows, emptied rows, and distinct values before and after cleaning for each cleaned column."""
    is_empty = F.col("cleaned") == ""
    return union_all(
        [
            _compute_rule_impact(
                raw, "patient_name", clean_person_name("patient_name"), is_empty
            ),
            _compute_rule_impact(raw, "doctor", clean_person_name("doctor"), is_empty),
            _compute_rule_impact(
                raw, "hospital", clean_hospital_name("hospital"), is_empty
            ),
            _compute_rule_impact(
                raw, "billing_amount", F.abs("billing_amount"), F.lit(False)
            ),
        ]
    )


def review_hospital_spellings(raw: DataFrame, hospitals: DataFrame) -> DataFrame:
    """List each cleaned hospital name with its id, if known, and the id of another with the same match key, if any."""
    cleaned_names = (
        raw.dropna(subset="hospital")
        .groupBy("hospital")
        .count()
        .groupBy(clean_hospital_name("hospital").alias("hospital"))
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("spellings"))
        .withColumn("loose", hospital_match_key("hospital"))
    )
    hospital_ids = ids_by_key(HOSPITAL, hospitals)
    # The two oldest hospitals per match key are enough: at least one differs from any given name.
    oldest_first = Window.partitionBy("loose").orderBy("hospital_id")
    oldest_two = (
        hospital_ids.withColumn("loose", hospital_match_key("hospital"))
        .withColumn("place", F.row_number().over(oldest_first))
        .filter(F.col("place") <= 2)
        .groupBy("loose")
        .agg(
            F.min("hospital_id").alias("oldest_id"),
            F.max("hospital_id").alias("next_id"),
        )
    )
    similar_id = F.coalesce(
        F.nullif("oldest_id", "hospital_id"), F.nullif("next_id", "hospital_id")
    )
    return lookup_all(
        cleaned_names,
        [Lookup(hospital_ids, ["hospital"]), Lookup(oldest_two, ["loose"])],
    ).select(
        "hospital",
        "row_count",
        "spellings",
        "hospital_id",
        similar_id.alias("similar_id"),
    )
