"""Dry-run a warehouse load without writing any data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.amounts import percent, zero_if_null
from wardstar.functions.rules import violates_any
from wardstar.operators.frames import union_all
from wardstar.plans.warehouse.audit import table_sizes
from wardstar.plans.warehouse.dimensions import (
    match_names,
    match_patients,
    find_missing_days,
)
from wardstar.schema import CALENDAR, FACTS, PATIENT, WAREHOUSE_SCHEMAS
from wardstar.sources.stored_rows import StoredRows
from wardstar.sources.tables import Tables


def preview_table_growth(staging_df: DataFrame, tables: Tables) -> DataFrame:
    """Return each warehouse table's row count and the exact number of rows appending `staging_df` would add.

    Dimensions are insert-only, so a spike in new insurers or hospitals, which usually indicates misaligned
    columns, is best caught before the load. Tables that do not exist yet are treated as empty.
    """
    empty_tables = {
        name: StoredRows(schema).read(staging_df.sparkSession)
        for name, schema in WAREHOUSE_SCHEMAS.items()
    }
    tables = {
        name: tables[name] if name in tables else empty_df
        for name, empty_df in empty_tables.items()
    }
    valid_df = staging_df.filter(~violates_any())
    inserts_by_table = {
        FACTS: valid_df,
        CALENDAR: find_missing_days(valid_df, tables[CALENDAR]),
        PATIENT.table: match_patients(valid_df, tables).filter(
            F.isnull(PATIENT.id_column)
        ),
    }
    new_names = (
        match_names(valid_df, tables).filter(F.isnull("id")).select("table_name")
    )
    inserts = union_all(
        [
            new_names,
            *(
                df.select(F.lit(name).alias("table_name"))
                for name, df in inserts_by_table.items()
            ),
        ]
    )
    sizes = table_sizes(tables).join(
        inserts.groupBy("table_name").count(), "table_name", "left"
    )
    new_rows = zero_if_null("count")
    return sizes.select(
        "table_name",
        "row_count",
        new_rows.alias("new_rows"),
        percent(new_rows, "row_count").alias("growth_pct"),
    )
