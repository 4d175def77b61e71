"""Ingest uploaded files into staging. Files are processed in bulk, but each is staged in full or not at all."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.amounts import zero_if_null
from wardstar.functions.date_formats import AMBIGUOUS, INFERRED
from wardstar.functions.rules import LOAD_RULES, Rule
from wardstar.operators.frames import union_all
from wardstar.plans.cleaning.steps import clean
from wardstar.plans.uploads.date_formats import with_inferred_dates
from wardstar.plans.uploads.headers import ACCEPTED, check_headers
from wardstar.plans.uploads.records import fault, parse_uploads
from wardstar.schema import EXTRA_COLUMNS, FIELD_NAMES, STAGING
from wardstar.session import run_concurrently
from wardstar.sources.csv_files import RECORD_METADATA_COLUMNS
from wardstar.sources.scratch import materialize
from wardstar.sources.store import Draft
from wardstar.sources.stored_rows import StoredRows

LOADED = "loaded"
FAILED = "failed"


@dataclass(frozen=True)
class Intake:
    """Parsing options and audit tables for ingesting uploads from one source.

    The `log` table records each upload's `status`, rejection or failure `reason`, `rows_loaded`, and how many
    of those rows have `ambiguous_dates`. The `faults` table stores every invalid record for the sender to review.
    """

    log: str = "upload_log"
    faults: str = "upload_faults"
    date_format: str | None = None
    rules: Sequence[Rule] = LOAD_RULES

    def stage(self, draft: Draft, uploads: DataFrame) -> StoredRows:
        """Log new uploads and overwrite the staging table with the rows of those that pass validation.

        Previously logged uploads are filtered out by id after parsing to avoid shuffling whole file contents.
        """
        header_statuses = check_headers(uploads)
        if self.log in draft:
            header_statuses = header_statuses.join(draft[self.log], "upload_id", "anti")
        records = materialize(self._cleaned(uploads))
        log_entries = draft.append(
            self.log, _build_upload_log(header_statuses, records)
        ).read(draft.spark)

        def filter_by_upload_status(status: str) -> DataFrame:
            return records.join(
                log_entries.filter(F.col("status") == status), "upload_id", "semi"
            )

        valid_records = filter_by_upload_status(LOADED).select(
            "upload_id", "record_no", *FIELD_NAMES, EXTRA_COLUMNS
        )
        invalid_records = (
            filter_by_upload_status(FAILED).dropna(subset="fault").drop("ambiguous")
        )
        writes = [
            partial(draft.replace, STAGING, valid_records),
            partial(draft.append, self.faults, invalid_records),
        ]
        return run_concurrently(draft.spark, writes)[0]

    def _cleaned(self, uploads: DataFrame) -> DataFrame:
        parsed = parse_uploads(uploads)
        should_infer_dates = self.date_format == INFERRED
        if should_infer_dates:
            parsed = with_inferred_dates(parsed, "upload_id")
        date_status = F.col("inferred.status") if should_infer_dates else F.lit(None)
        cleaned = clean(
            materialize(parsed),
            "record_no",
            ["upload_id", *RECORD_METADATA_COLUMNS],
            self.date_format,
        )
        validation_columns = {
            "fault": fault(self.rules, date_status),
            "ambiguous": date_status == AMBIGUOUS,
        }
        return cleaned.withColumns(validation_columns).drop("inferred")


def _build_upload_log(header_statuses: DataFrame, records: DataFrame) -> DataFrame:
    counts = records.groupBy("upload_id").agg(
        F.count("*").alias("rows"), F.count_if("ambiguous").alias("ambiguous")
    )
    # Union the few errors with the counts afterwards: finding the first error across all records would force a sort.
    errors = records.dropna(subset="fault").select(
        "upload_id", F.struct("record_no", "fault").alias("first")
    )
    aggs = (F.min(name).alias(name) for name in ("rows", "ambiguous", "first"))
    status = (
        F.when(F.col("status") != ACCEPTED, F.col("status"))
        .when(F.isnull("first"), LOADED)
        .otherwise(FAILED)
    )
    reason = F.when(
        status == FAILED,
        F.format_string("record %d: %s", "first.record_no", "first.fault"),
    ).when(status != LOADED, F.coalesce("missing", F.lit("not a .csv file in UTF-8")))
    return header_statuses.join(
        union_all([counts, errors]).groupBy("upload_id").agg(*aggs), "upload_id", "left"
    ).select(
        "upload_id",
        "file_name",
        "received_at",
        status.alias("status"),
        reason.alias("reason"),
        zero_if_null(F.when(status == LOADED, F.col("rows"))).alias("rows_loaded"),
        zero_if_null(F.when(status == LOADED, F.col("ambiguous"))).alias(
            "ambiguous_dates"
        ),
    )
