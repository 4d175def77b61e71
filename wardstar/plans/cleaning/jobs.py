"""Cleaning jobs over a folder of tables. Output is written to `output_dir`, or to a new folder by default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.errors import ConfigurationError
from wardstar.functions.rules import violates_any, broken_rules
from wardstar.plans.cleaning import impact, recovery, staging, steps
from wardstar.schema import (
    DATE_FIELDS,
    FIELD_NAMES,
    HOSPITAL,
    PERSON_FIELDS,
    RAW,
    STAGING,
)
from wardstar.sources.scratch import materialize
from wardstar.sources.store import open_output_store
from wardstar.sources.tables import TableFolder


def clean_person_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient and doctor names in title case, with titles and suffixes removed."""
    return steps.standardise_people(TableFolder(spark, data_dir)[RAW]).select(
        "row_no", *PERSON_FIELDS
    )


def clean_hospital_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hospital names with commas, any dangling "and" and extra whitespace removed."""
    return steps.standardise_hospital(TableFolder(spark, data_dir)[RAW]).select(
        "row_no", "hospital"
    )


def parse_admission_dates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the parsed dates and length of stay of every raw row, and quarantine rows with unparseable dates."""
    parsed_df = steps.with_stay_status(
        steps.convert_dates(TableFolder(spark, data_dir)[RAW])
    )
    unparseable_df = parsed_df.filter(F.isnotnull("unreadable_dates"))
    open_output_store(spark, output_dir).replace_tables(
        {staging.UNREADABLE_DATES: unparseable_df}
    )
    return parsed_df.select("row_no", *DATE_FIELDS, "stay_days", "status")


def unreadable_date_recovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair unambiguous dates and publish the recovered rows as a raw table that is ready to load.

    Returns every row that had an unparseable date, with its resulting dates and recovery status.
    """
    tables = TableFolder(spark, data_dir)
    output_store = open_output_store(spark, output_dir)
    if output_store.location == tables.folder:
        raise ConfigurationError(
            "publish the recovered rows elsewhere: here they would hide the raw table"
        )
    recovery_df = materialize(recovery.recover_dates(tables[RAW]))
    output_store.replace_tables(
        {RAW: recovery_df.filter(F.col("status") == "recovered").drop("status")}
    )
    return recovery_df.select("row_no", *DATE_FIELDS, "status")


def clean_admissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean all raw rows, publish them as the staging table and as CSV, and return the staged rows."""
    draft = open_output_store(spark, output_dir).draft()
    validated_rows = staging.stage(
        draft, steps.clean(TableFolder(spark, data_dir)[RAW])
    )
    draft.replace(staging.UNREADABLE_DATES, validated_rows.unreadable)
    staging.export_csv(draft, draft[STAGING])
    return draft.publish()[STAGING].select("row_no", *FIELD_NAMES)


def cleaned_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the staging table as CSV and return the rows read back from the export."""
    draft = open_output_store(spark, output_dir).draft()
    staging.export_csv(draft, TableFolder(spark, data_dir)[STAGING])
    return staging.read_exported_csv(draft.publish())


def staging_constraint_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine staged rows that violate a load rule and return the violation count per rule."""
    staged_df = TableFolder(spark, data_dir)[STAGING]
    invalid_df = staged_df.filter(violates_any()).withColumn(
        "broken_rules", broken_rules()
    )
    snapshot = open_output_store(spark, output_dir).replace_tables(
        {staging.REFUSED_ROWS: invalid_df}
    )
    return staging.count_violations(snapshot[staging.REFUSED_ROWS])


def negative_billing_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how correcting the sign of negative amounts affects each insurer's revenue."""
    return impact.sign_correction_by_insurer(TableFolder(spark, data_dir)[RAW])


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows each cleaning step changes and how many distinct values it merges."""
    return impact.impact_by_column(TableFolder(spark, data_dir)[RAW])


def hospital_spelling_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify cleaned hospital names as known, new, or a variant of a known name."""
    tables = TableFolder(spark, data_dir)
    return impact.review_hospital_spellings(tables[RAW], tables[HOSPITAL.table])
