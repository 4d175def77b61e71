"""Header validation and duplicate detection for uploads, before any records are parsed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.csv_text import (
    extract_first_record,
    missing_headers,
    split_fields,
)
from wardstar.functions.fingerprints import text_fingerprint
from wardstar.operators.joins import lookup
from wardstar.operators.ordering import with_running_totals
from wardstar.sources.scratch import materialize

ACCEPTED = "accepted"
ARRIVAL_ORDER = ("received_at", "upload_id")


def with_header_status(uploads: DataFrame) -> DataFrame:
    """Add the `header`, the `status` (wrong_type, missing_columns or accepted) and the `missing` column names."""
    is_csv = (
        F.isnotnull("csv_text")
        & F.isnotnull("file_name")
        & F.col("file_name").endswith(".csv")
    )
    has_missing_columns = F.array_size(missing_headers("header")) > 0
    return uploads.withColumn(
        "header", split_fields(extract_first_record("csv_text"))
    ).withColumns(
        {
            "status": F.when(~is_csv, "wrong_type")
            .when(has_missing_columns, "missing_columns")
            .otherwise(ACCEPTED),
            "missing": F.when(
                is_csv & has_missing_columns,
                F.array_join(missing_headers("header"), ", "),
            ),
        }
    )


def check_headers(uploads: DataFrame) -> DataFrame:
    """Return one validation result per upload. Redeliveries are deduplicated last to avoid shuffling file content."""
    return (
        with_header_status(uploads)
        .select("upload_id", "file_name", "received_at", "status", "missing")
        .distinct()
    )


def find_duplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Return uploads that duplicate the content of an earlier upload, numbered in arrival order."""
    fingerprints = materialize(
        uploads.select(
            *ARRIVAL_ORDER, "file_name", text_fingerprint("csv_text").alias("text")
        ).distinct()
    )
    first_uploads = (
        fingerprints.groupBy("text")
        .agg(
            F.min(F.struct(*ARRIVAL_ORDER, "file_name")).alias("first"),
            F.count("*").alias("uploads"),
        )
        .filter(F.col("uploads") > 1)
    )
    duplicates = lookup(
        fingerprints, materialize(first_uploads), ["text"], "inner", salted=True
    )
    numbered = with_running_totals(
        duplicates, ARRIVAL_ORDER, {"copy_no": F.lit(1)}, ["text"]
    )
    return numbered.filter(F.col("copy_no") > 1).select(
        "upload_id",
        F.col("first.upload_id").alias("first_upload_id"),
        F.col("copy_no").cast("int"),
        F.col("file_name").eqNullSafe(F.col("first.file_name")).alias("same_name"),
    )
