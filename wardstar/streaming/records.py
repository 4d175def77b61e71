"""Append streaming records to Parquet tables. Spark's file sink provides exactly-once writes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from wardstar.functions.fingerprints import FINGERPRINT, admission_fingerprint
from wardstar.operators.copies import thin_copies
from wardstar.plans.cleaning.steps import nan_as_missing, standardise_people
from wardstar.schema import FIELD_NAMES, HEADERS, RAW_TYPES, struct_of
from wardstar.sources.csv_files import rename_headers_to_fields
from wardstar.sources.stored_rows import CSV_OPTIONS
from wardstar.sources.tables import FILE_STREAM_OPTIONS
from wardstar.streaming.running import StateSize, run_available_now


def _append_stream(
    df: DataFrame, target_dir: str, state_size: StateSize = StateSize.NONE
) -> DataFrame:
    writer = df.writeStream.format("parquet").option("path", f"{target_dir}/rows")
    run_available_now(df.sparkSession, writer, f"{target_dir}/checkpoint", state_size)
    return df.sparkSession.read.schema(df.schema).parquet(f"{target_dir}/rows")


def ingest_landing_folder(
    spark: SparkSession,
    landing_dir: str,
    target_dir: str,
    extra_columns: Mapping[str, DataType] | None = None,
) -> DataFrame:
    """Append new `.csv` files in `landing_dir` to the raw table at `target_dir` and return that table.

    This is the fast path for exports with a fixed schema: the 15 columns in field order, followed by
    `extra_columns`. A header mismatch or malformed number fails the run to avoid loading incorrect data.
    To recover, fix or truncate the file in place and rerun.
    """
    extra_types = dict(extra_columns or {})
    schema = struct_of(
        **{HEADERS[name]: data_type for name, data_type in RAW_TYPES.items()},
        **extra_types,
    )
    reader = spark.readStream.schema(schema).options(
        **CSV_OPTIONS,
        **FILE_STREAM_OPTIONS,
        enforceSchema=False,
        mode="FAILFAST",
        pathGlobFilter="*.csv",
    )
    raw_df = nan_as_missing(rename_headers_to_fields(reader.csv(landing_dir)))
    return _append_stream(raw_df.select(*extra_types, *FIELD_NAMES), target_dir)


def deduplicate_stream(raw_df: DataFrame, target_dir: str) -> DataFrame:
    """Standardise names, append distinct admissions to the table at `target_dir` and return that table.

    Deduplication applies across all runs. The state store holds a fingerprint per admission instead of
    its fields. Heavily duplicated rows are partially deduplicated before the shuffle to avoid skewing
    the task that handles their fingerprint.
    """
    deduplicated_df = (
        nan_as_missing(standardise_people(raw_df))
        .select(*FIELD_NAMES, admission_fingerprint())
        .transform(thin_copies, [FINGERPRINT])
        .dropDuplicates([FINGERPRINT])
        .select(*FIELD_NAMES)
    )
    return _append_stream(deduplicated_df, target_dir, StateSize.LARGE)
