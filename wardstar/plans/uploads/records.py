"""Parse the records of accepted uploads using each file's own header."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions import csv_text
from wardstar.functions.date_formats import FORMAT_MISMATCH
from wardstar.functions.rules import LOAD_RULES, Rule
from wardstar.plans.cleaning.steps import (
    convert_dates,
    standardise_hospital,
    standardise_people,
)
from wardstar.plans.uploads.headers import ACCEPTED, with_header_status
from wardstar.schema import HEADERS
from wardstar.sources.csv_files import cast_records, with_values

MALFORMED_RECORDS = "malformed_records"

# Ordered from narrowest to widest: a column gets the widest type required by any of its values.
INFERRED_TYPES = ("empty", "integer", "double", "string")

# Records are shuffled in chunks of this size. A small file stays in one task, where per-file aggregates
# benefit from partial aggregation before their shuffle, while a large file is distributed across all tasks.
RECORDS_PER_CHUNK = 32


def _split_into_record_chunks(uploads: DataFrame) -> DataFrame:
    """Split each accepted upload into deduplicated chunks of raw records (`run`), with the file's column layout."""
    file_columns = ["upload_id", "positions", "extra_names"]
    records = F.when(F.col("status") == ACCEPTED, csv_text.split_records("csv_text"))
    files = csv_text.with_column_layout(with_header_status(uploads)).select(
        *file_columns, records.alias("records")
    )
    chunk_starts = F.sequence(
        F.lit(1), F.array_size("records"), F.lit(RECORDS_PER_CHUNK)
    )
    chunks = F.transform(
        chunk_starts, lambda start: F.slice("records", start, RECORDS_PER_CHUNK)
    )
    return files.select(
        *file_columns, F.posexplode(chunks).alias("run_no", "run")
    ).distinct()


def split_uploads(uploads: DataFrame) -> DataFrame:
    """Explode accepted uploads into one row per record and apply `with_values`. The header is record 0.

    A single shuffle deduplicates redelivered uploads and distributes large files before the expensive field parsing.
    """
    # An unclosed quote extends to the end of the file, so only the last record needs to be checked.
    unclosed_index = F.when(
        csv_text.has_unclosed_quote(F.element_at("run", -1)), F.array_size("run") - 1
    )
    record_no = F.col("run_no") * RECORDS_PER_CHUNK + F.col("at")
    return (
        _split_into_record_chunks(uploads)
        .withColumn("open_at", unclosed_index)
        .select("*", F.posexplode_outer("run").alias("at", "record_text"))
        .withColumns(
            {"record_no": record_no, "unclosed": F.equal_null("at", "open_at")}
        )
        .drop("run", "run_no", "open_at", "at")
        .transform(with_values)
    )


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse accepted uploads with `cast_records`, returning one typed row per record, numbered from 1."""
    return cast_records(
        split_uploads(uploads).filter(F.col("record_no") > 0), "upload_id", "record_no"
    )


def fault(
    rules: Sequence[Rule] = LOAD_RULES, date_status: Column | None = None
) -> Column:
    """Return the first validation error for a parsed and cleaned record, or null if it can be loaded."""
    date_error = F.when(F.lit(date_status) == FORMAT_MISMATCH, "stray_date").otherwise(
        "unreadable_date"
    )
    reason = F.when(F.col("malformed"), "malformed").when(
        F.isnotnull("unreadable_dates"), date_error
    )
    for rule in rules:
        reason = reason.when(rule.is_broken, rule.name)
    return reason


def find_invalid_records(parsed: DataFrame) -> DataFrame:
    """Return the records that prevent their file from loading, including duplicates."""
    cleaned = convert_dates(standardise_hospital(standardise_people(parsed)))
    # Explode instead of filtering: predicate pushdown would repeat the parsing for each field the filter checks.
    reasons = F.explode(F.array_compact(F.array(fault())))
    return cleaned.select("upload_id", "record_no", reasons.alias("reason"))


def infer_column_types(uploads: DataFrame) -> DataFrame:
    """Return the name, non-null count and inferred type of each column in each accepted upload."""
    is_header = F.col("record_no") == 0
    cells = F.when(is_header, F.col("fields")).when(~F.col("broken"), F.col("values"))
    value = F.when(~is_header, F.col("cell"))
    type_index = (
        F.when(value.isNull(), 0)
        .when(~value.rlike(csv_text.DECIMAL_PATTERN), 3)
        .when(~value.rlike(csv_text.INTEGER_PATTERN), 2)
        .otherwise(1)
    )
    # Pre-aggregate by name: taking the `max` of a string directly would force a sort of every cell.
    column_stats = (
        split_uploads(uploads)
        .select("upload_id", "record_no", F.posexplode(cells).alias("position", "cell"))
        .groupBy(
            "upload_id", "position", F.when(is_header, F.col("cell")).alias("name")
        )
        .agg(F.count(value).alias("filled"), F.max(type_index).alias("needed"))
        .groupBy("upload_id", "position")
        .agg(
            F.max("name").alias("header_name"),
            F.sum("filled").alias("non_null"),
            F.max("needed").alias("widest"),
        )
    )
    return column_stats.select(
        "upload_id",
        (F.col("position") + 1).alias("field_no"),
        "header_name",
        F.col("header_name").isin(*HEADERS.values()).alias("required"),
        "non_null",
        F.get(F.lit(list(INFERRED_TYPES)), F.col("widest")).alias("inferred_type"),
    )
