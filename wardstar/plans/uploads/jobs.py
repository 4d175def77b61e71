"""Jobs that process the `upload_files` and `regional_uploads` tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.date_formats import INFERRED
from wardstar.plans.cleaning.staging import export_csv
from wardstar.plans.uploads import date_formats, headers, records
from wardstar.plans.uploads.intake import Intake
from wardstar.schema import (
    EXTRA_COLUMNS,
    FIELD_NAMES,
    REGIONAL_UPLOADS,
    STAGING,
    UPLOADS,
)
from wardstar.sources.scratch import scratch_scope
from wardstar.sources.store import open_output_store
from wardstar.sources.tables import TableFolder

PARSED_RECORDS = "parsed_records"


def upload_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each upload is a CSV file with all required columns, and list any that are missing."""
    return headers.check_headers(TableFolder(spark, data_dir)[UPLOADS]).select(
        "upload_id", "status", "missing"
    )


def upload_csv_parse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the records of accepted uploads as typed rows and quarantine the raw text of malformed records."""
    parsed = records.parse_uploads(TableFolder(spark, data_dir)[UPLOADS])
    draft = open_output_store(spark, output_dir).draft()
    parse_status = F.when(F.col("malformed"), "malformed").otherwise("sound")
    valid, malformed = draft.split(
        PARSED_RECORDS, parsed, parse_status, ("sound", "malformed")
    )
    draft.replace(
        PARSED_RECORDS,
        (valid + malformed).keeping(
            ["upload_id", "record_no", "malformed", *FIELD_NAMES]
        ),
    )
    draft.replace(
        records.MALFORMED_RECORDS,
        malformed.keeping(["upload_id", "record_no", "malformed_text"]),
    )
    return draft.publish()[PARSED_RECORDS]


def upload_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns of each accepted upload with the types inferred from their values."""
    return records.infer_column_types(TableFolder(spark, data_dir)[UPLOADS])


def upload_fault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid records a sender must fix before the file can load, each with its failure reason."""
    return records.find_invalid_records(
        records.parse_uploads(TableFolder(spark, data_dir)[UPLOADS])
    )


def resent_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uploads that duplicate the content of an earlier upload and would be loaded twice."""
    return headers.find_duplicate_uploads(TableFolder(spark, data_dir)[UPLOADS])


def upload_date_format_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dates of each well-formed record using the format inferred for its file."""
    parsed = records.parse_uploads(TableFolder(spark, data_dir)[UPLOADS])
    with_dates = date_formats.with_inferred_dates(parsed, "upload_id")
    return with_dates.filter(~F.col("malformed")).select(
        "upload_id", "record_no", "inferred.*"
    )


def stage_with_extra_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and stage the regional uploads and export them to CSV, preserving sender-specific columns.

    Nothing is loaded into the warehouse, so its rules do not apply, and each run is a full refresh. Returns one
    row per staged record and extra column, or a single row per record if its file has no extra columns.
    """
    ingestion = Intake("staging_log", "staging_faults", INFERRED, rules=())
    draft = open_output_store(spark, output_dir).draft()
    draft.drop(ingestion.log, ingestion.faults)
    with scratch_scope():
        ingestion.stage(draft, TableFolder(spark, data_dir)[REGIONAL_UPLOADS])
    export_csv(draft, draft[STAGING])
    extras = F.explode_outer(EXTRA_COLUMNS).alias("extra_name", "extra_value")
    return draft.publish()[STAGING].select(
        "upload_id", "record_no", extras, *FIELD_NAMES
    )
