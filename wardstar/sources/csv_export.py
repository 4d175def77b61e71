"""Export admissions to CSV, preserving extra source columns under their original names."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstar.schema import EXTRA_COLUMNS, HEADERS
from wardstar.session import run_concurrently
from wardstar.sources.csv_files import with_csv_headers
from wardstar.sources.stored_rows import FORMAT_OPTIONS, StoredRows, write_rows


def _write_by_layout(admissions: DataFrame, extras: int, folder: str) -> None:
    """Write admissions with exactly `extras` extra columns, one file per set of column names and input partition.

    Headers are written as data rows because Spark uses one header for all files and rejects column names that
    differ only in case.
    """
    entries = F.sort_array(F.map_entries(EXTRA_COLUMNS))
    partition_columns = ["layout", "part"]
    header = F.concat(F.lit(list(HEADERS.values())), entries["key"])
    record = F.concat(
        F.array(*(F.col(name).cast("string") for name in HEADERS.values())),
        entries["value"],
    )
    is_first_row = (
        F.row_number().over(
            Window.partitionBy(*partition_columns).orderBy(*partition_columns)
        )
        == 1
    )
    (
        with_csv_headers(
            admissions.filter(F.size(EXTRA_COLUMNS) == extras), EXTRA_COLUMNS
        )
        .withColumns(
            {
                "layout": F.sha2(F.to_json(entries["key"]), 256),
                "part": F.spark_partition_id(),
            }
        )
        .withColumn("header", F.when(is_first_row, header))
        .select(
            *partition_columns,
            F.posexplode(F.array("header", record)).alias("kind", "cells"),
        )
        .dropna(subset="cells")
        .sortWithinPartitions(*partition_columns, "kind")
        .select(
            *partition_columns,
            *(F.col("cells")[position] for position in range(len(HEADERS) + extras)),
        )
        .write.partitionBy(*partition_columns)
        .options(**FORMAT_OPTIONS["csv"] | {"header": False, "maxRecordsPerFile": 0})
        .csv(f"{folder}/with-{extras}-extra")
    )


def write_csv_files(admissions: DataFrame, folder: str) -> StoredRows:
    """Write CSV files to a new directory, each with a header of the 15 required fields and any extra columns.

    Admissions without extra columns are written directly under `folder`. The returned `StoredRows` reads the
    15 required fields of all admissions.
    """
    if EXTRA_COLUMNS not in admissions.columns:
        return write_rows(with_csv_headers(admissions), folder, "csv")
    stored_rows = write_rows(
        with_csv_headers(admissions.filter(F.isnull(EXTRA_COLUMNS))), folder, "csv"
    )
    extra_column_counts = (
        admissions.dropna(subset=EXTRA_COLUMNS)
        .agg(F.collect_set(F.size(EXTRA_COLUMNS)))
        .first()[0]
    )
    run_concurrently(
        admissions.sparkSession,
        [
            partial(_write_by_layout, admissions, count, folder)
            for count in extra_column_counts
        ],
    )
    return stored_rows
