"""Duplicate detection for raw admissions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.amounts import zero_if_null
from wardstar.functions.dates import arrival_sort_key
from wardstar.functions.fingerprints import FINGERPRINT, admission_fingerprint
from wardstar.operators.copies import possible_copies, with_original_id
from wardstar.operators.joins import lookup
from wardstar.operators.ordering import with_global_row_number
from wardstar.plans.cleaning.steps import (
    nan_as_missing,
    standardise_hospital,
    standardise_people,
)
from wardstar.schema import FIELD_NAMES
from wardstar.sources.scratch import materialize

ADMISSION_KEY = ("patient_name", "hospital", "date_of_admission")


def find_exact_duplicates(raw: DataFrame) -> DataFrame:
    """Return exact duplicates of earlier records, numbered by patient name with nulls last."""
    records_df = nan_as_missing(raw).select(
        "row_no", *FIELD_NAMES, admission_fingerprint()
    )
    duplicates_df = with_original_id(
        records_df, [FINGERPRINT], "row_no", "first_row_no", copies_only=True
    ).drop(FINGERPRINT)
    # A sort reads its input twice, so materialize the small set of duplicates first.
    numbered_df = with_global_row_number(
        materialize(duplicates_df),
        [F.asc_nulls_last("patient_name"), "row_no"],
        "place",
    )
    return numbered_df.select("row_no", "first_row_no", "place", *FIELD_NAMES)


def _has_multiple_values(column: str) -> Column:
    """Check whether a group has multiple distinct values, including null, without collecting a set."""
    return (F.min(column) != F.max(column)) | F.count(column).between(
        1, F.count("*") - 1
    )


def find_conflicting_versions(raw: DataFrame) -> DataFrame:
    """Return admissions (same patient, hospital and date) with conflicting rows, listing the columns that differ.

    Only rows that share a patient and admission date with another row are fully cleaned and compared.
    """
    non_key_fields = [name for name in FIELD_NAMES if name not in ADMISSION_KEY]
    versions_df = (
        raw.dropna(subset=ADMISSION_KEY)
        .transform(standardise_people, ["patient_name"])
        .transform(possible_copies, ["patient_name", "date_of_admission"])
        .transform(standardise_people, ["doctor"])
        .transform(standardise_hospital)
        .transform(nan_as_missing)
        .groupBy(*FIELD_NAMES)
        .agg(F.min("row_no").alias("row_no"), F.count("*").alias("copies"))
    )
    admissions_df = versions_df.groupBy(*ADMISSION_KEY).agg(
        F.min("row_no").alias("first_row_no"),
        F.sum("copies").alias("row_count"),
        F.count("*").alias("versions"),
        F.concat_ws(
            ",", *(F.when(_has_multiple_values(name), name) for name in non_key_fields)
        ).alias("differing"),
    )
    return admissions_df.filter(F.col("versions") > 1)


def count_cross_batch_duplicates(raw: DataFrame) -> DataFrame:
    """Count resent records and sum the billing they would double-count, per batch and first-seen batch."""
    # Shuffle only the fingerprint and billing amount instead of all 15 fields.
    batch_records_df = materialize(
        nan_as_missing(standardise_people(raw))
        .groupBy(admission_fingerprint(), "billing_amount", "batch_id")
        .agg(F.min(arrival_sort_key()).alias("arrival"))
    )
    multi_batch_df = (
        batch_records_df.groupBy(FINGERPRINT)
        .agg(
            F.min_by("batch_id", "arrival").alias("first_batch_id"),
            F.count("*").alias("batches"),
        )
        .filter(F.col("batches") > 1)
    )
    return (
        lookup(batch_records_df, materialize(multi_batch_df), [FINGERPRINT], "inner")
        .filter(F.col("batch_id") != F.col("first_batch_id"))
        .groupBy("batch_id", "first_batch_id")
        .agg(
            F.count("*").alias("records"),
            zero_if_null(F.sum(F.abs("billing_amount"))).alias("billing_at_risk"),
        )
    )
