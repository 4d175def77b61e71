"""Streaming jobs that run on a folder of tables.

Each job reads its input as a file stream and returns the stored result once it has caught up. When rerun
with the same `output_dir`, it resumes from the checkpoint there and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardstar.plans.reports.after_uploads import UPLOAD_RANKINGS, UPLOAD_REPORTS
from wardstar.plans.warehouse.tables import open_warehouse
from wardstar.schema import PATIENT, RAW, UPLOADS
from wardstar.session import resolve_output_folder
from wardstar.sources.store import Snapshot, open_output_store
from wardstar.sources.tables import TableFolder
from wardstar.streaming import monitors, records, register, uploads


def _load_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None, rankings: bool
) -> Snapshot:
    warehouse = open_warehouse(spark, data_dir, output_dir)
    return uploads.load_uploads(
        TableFolder(spark, data_dir).stream(UPLOADS),
        warehouse,
        UPLOADS,
        rankings=rankings,
    )


def upload_to_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate, clean and load each uploaded file, and return its outcome and the post-load KPIs."""
    return _load_uploads(spark, data_dir, output_dir, rankings=False)[
        UPLOAD_REPORTS
    ].drop("received_at")


def upload_top_hospitals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the same load as `upload_to_report` and return the top five hospitals by billing after each upload."""
    return _load_uploads(spark, data_dir, output_dir, rankings=True)[
        UPLOAD_RANKINGS
    ].drop("received_at")


def stream_clean_dedupe(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise names and deduplicate admissions, regardless of how often or how late duplicates arrive."""
    target_path = f"{resolve_output_folder(spark, output_dir)}/distinct_admissions"
    return records.deduplicate_stream(
        TableFolder(spark, data_dir).stream(RAW), target_path
    )


def stream_patient_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert patients from the raw records into the patient register, matching them to the patient dimension."""
    tables = TableFolder(spark, data_dir)
    return register.track_patients(
        tables.stream(RAW), tables[PATIENT.table], open_output_store(spark, output_dir)
    )


def stream_monthly_admissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count raw admissions per month, including late-arriving records."""
    return monitors.track_monthly_admissions(
        TableFolder(spark, data_dir).stream(RAW), open_output_store(spark, output_dir)
    )


def stream_daily_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute data quality metrics for raw records by received date, flagging days over the alert threshold."""
    return monitors.track_daily_quality(
        TableFolder(spark, data_dir).stream(RAW), open_output_store(spark, output_dir)
    )


def stream_hospital_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update per-hospital KPIs incrementally from newly loaded facts."""
    return monitors.track_hospital_kpis(
        TableFolder(spark, data_dir), open_output_store(spark, output_dir)
    )
