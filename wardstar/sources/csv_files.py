"""Read admissions from CSV files."""

from __future__ import annotations

import logging
import posixpath
from functools import reduce
from operator import or_
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.errors import (
    EncodingError,
    MissingColumnsError,
    NoDataError,
    UnreadableFileError,
)
from wardstar.functions import csv_text
from wardstar.functions.amounts import nan_to_null
from wardstar.operators.frames import alias_columns
from wardstar.operators.joins import lookup
from wardstar.schema import (
    EXTRA_COLUMNS,
    FIELD_NAMES,
    HEADERS,
    TIMESTAMP,
    NUMERIC_FIELDS,
    TEXT,
)
from wardstar.sources.csv_records import split_into_records
from wardstar.sources.filesystem import SharedPath
from wardstar.sources.scratch import materialize
from wardstar.sources.tables import FILE_STREAM_OPTIONS

logger = logging.getLogger(__name__)

# Columns that distinguish parsed records, in addition to the 15 admission fields.
RECORD_METADATA_COLUMNS = ("malformed", "malformed_text", EXTRA_COLUMNS)


def with_csv_headers(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the 15 fields under their CSV headers, then any extra columns. NaN billing amounts become null."""
    fields_df = df.withColumn("billing_amount", nan_to_null("billing_amount")).select(
        *FIELD_NAMES, *extra_columns
    )
    return fields_df.toDF(*HEADERS.values(), *extra_columns)


def rename_headers_to_fields(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({header: name for name, header in HEADERS.items()})


def with_values(records: DataFrame) -> DataFrame:
    """Split `record_text` into `fields`, and add `values`, a copy with missing fields set to null.

    A record is flagged as `broken` if it is `unclosed` or has more fields than its header has `positions`.
    """
    has_too_many_fields = F.array_size("fields") > F.array_size("positions")
    return records.withColumn(
        "fields", csv_text.split_fields(F.col("record_text"))
    ).withColumns(
        {
            "values": F.transform("fields", csv_text.null_if_missing),
            "broken": has_too_many_fields | F.col("unclosed"),
        }
    )


def cast_records(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Cast records to raw admissions. Expects the output of `with_values` with each file's column layout.

    A record is `malformed` if it is `broken` or contains an invalid number. Its fields are then null and its
    `record_text` is preserved as `malformed_text`. CSV columns beyond the 15 fields go into `extra_columns`.
    """
    is_valid = ~F.col("malformed")
    parsed_columns = {name: f"{name}_number" for name in NUMERIC_FIELDS}
    parse_failures = (
        F.isnotnull(name) & F.isnull(parsed_name)
        for name, parsed_name in parsed_columns.items()
    )
    return (
        records.withColumns(csv_text.extract_field_values("values", "positions"))
        .withColumns(
            {
                parsed_name: csv_text.parse_number(name)
                for name, parsed_name in parsed_columns.items()
            }
        )
        .withColumn("malformed", reduce(or_, parse_failures, F.col("broken")))
        .select(
            *passthrough_columns,
            "malformed",
            *alias_columns(
                {
                    name: F.when(is_valid, F.col(parsed_columns.get(name, name)))
                    for name in FIELD_NAMES
                }
            ),
            csv_text.extract_extra_values("values", "positions", "extra_names").alias(
                EXTRA_COLUMNS
            ),
            F.when(~is_valid, F.col("record_text")).alias("malformed_text"),
        )
    )


def _list_hidden_files(spark: SparkSession, path: str) -> list[str]:
    """List CSV files whose names start with a dot or underscore. Spark skips these, with no option to include them."""
    files = (
        file
        for pattern in (path, f"{path}/[_.]*.csv")
        for file in SharedPath(spark, pattern).matches()
    )
    return [
        file
        for file in files
        if file.endswith(".csv") and posixpath.basename(file).startswith(("_", "."))
    ]


def _read_validated_layouts(records: DataFrame, csv_paths: list[str]) -> DataFrame:
    """Read each file's column layout from its header. Raise if a file is empty, not UTF-8 or missing columns."""
    is_header = F.col("record_no") == 0
    is_invalid_utf8 = ~F.is_valid_utf8("record_text")
    header = F.when(is_header, csv_text.split_fields(F.col("record_text"))).alias(
        "header"
    )
    check_df = records.filter(is_header | is_invalid_utf8).select(
        "source_file", header, is_invalid_utf8.alias("garbled")
    )
    layouts_df = materialize(csv_text.with_column_layout(check_df.distinct()))
    missing = csv_text.missing_headers("header")
    summary = layouts_df.agg(
        F.count("header").alias("headers"),
        F.min(F.when(F.col("garbled"), F.col("source_file"))).alias("garbled"),
        F.min(
            F.when(F.array_size(missing) > 0, F.struct("source_file", missing))
        ).alias("incomplete"),
    ).first()
    if summary.garbled:
        raise EncodingError(f"{summary.garbled} is not UTF-8 text")
    if summary.incomplete:
        raise MissingColumnsError(*summary.incomplete)
    if summary.headers < len(csv_paths):
        empty_files = {urlparse(file).path: file for file in csv_paths}
        for row in layouts_df.select("source_file").toLocalIterator():
            del empty_files[urlparse(row.source_file).path]
        raise MissingColumnsError(min(empty_files.values()), list(HEADERS.values()))
    return layouts_df.select("source_file", "positions", "extra_names")


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw admissions from a `.csv` file or folder, as `cast_records` output with `source_file` and `record_no`.

    Each file is parsed using its own header and the same rules as an upload, and can be split across tasks
    regardless of its content. An unreadable `.csv` file raises `UnreadableFileError` or `MissingColumnsError`;
    other file types are skipped with a warning.
    """
    if hidden_files := _list_hidden_files(spark, path):
        raise UnreadableFileError(
            f"rename {hidden_files[0]}: Spark reads no file whose name begins like that"
        )
    text_df = spark.read.text(path, lineSep="\n")
    csv_paths = []
    for file in text_df.inputFiles():
        if file.endswith(".csv"):
            csv_paths.append(file)
        else:
            logger.warning("%s is no .csv file and is left out", file)
    if not csv_paths:
        raise NoDataError(f"there is no .csv file at {path}")
    records = split_into_records(
        text_df.filter(F.col("_metadata.file_name").endswith(".csv"))
    )
    data_df = lookup(
        records.filter(F.col("record_no") > 0),
        _read_validated_layouts(records, csv_paths),
        ["source_file"],
    )
    return cast_records(with_values(data_df), "source_file", "record_no")


def stream_files_as_uploads(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream files of any type from a landing folder, using the `upload_files` schema.

    A file that is not UTF-8 gets a null `csv_text` and is rejected downstream as the wrong file type.
    """
    for file in _list_hidden_files(spark, landing_dir):
        logger.warning(
            "%s counts as still arriving, and is left until it is renamed", file
        )
    files_df = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .options(**FILE_STREAM_OPTIONS)
        .load(landing_dir)
    )
    return files_df.select(
        F.xxhash64("path").alias("upload_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").cast(TIMESTAMP).alias("received_at"),
        F.try_validate_utf8(F.col("content").cast(TEXT)).alias("csv_text"),
    )
