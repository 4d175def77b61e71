"""Open a warehouse and track the high-water marks of its surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardstar.operators.frames import union_all
from wardstar.schema import FACTS, ID_COLUMNS, WAREHOUSE_SCHEMAS
from wardstar.sources.store import Draft, TableStore, open_output_store
from wardstar.sources.stored_rows import StoredRows
from wardstar.sources.tables import TableFolder


def open_warehouse(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> TableStore:
    """Open the warehouse at `location`, initializing it from the warehouse tables in `data_dir` if it is new.

    The source files are referenced in place and are never copied or modified.
    """
    store = open_output_store(spark, location)
    draft = store.draft()
    if FACTS not in draft:
        source_tables = TableFolder(spark, data_dir)
        for table in WAREHOUSE_SCHEMAS:
            if table in source_tables:
                draft.replace(table, source_tables.stored(table))
        create_missing_tables(draft)
        draft.publish()
    return store


def create_missing_tables(draft: Draft) -> None:
    for table, schema in WAREHOUSE_SCHEMAS.items():
        if table not in draft:
            draft.replace(table, StoredRows(schema))


def get_max_ids(draft: Draft, *tables: str) -> dict[str, int]:
    """Return each table's id high-water mark, or 0 if it has none, using a single query.

    The results are committed with the tables, so later calls scan only newly added rows.
    """

    def read_new_ids(table: str) -> DataFrame:
        stored_rows = draft.stored[table]
        df = (
            stored_rows.since(draft.notes.get(f"bookmark.last_id.{table}"))
            or stored_rows
        ).read(draft.spark)
        return df.selectExpr(f"'{table}' AS table_name", f"{ID_COLUMNS[table]} AS id")

    for table, max_id in (
        union_all(map(read_new_ids, tables)).groupBy("table_name").max("id").collect()
    ):
        draft.notes[f"last_id.{table}"] = max(
            max_id, draft.notes.get(f"last_id.{table}", max_id)
        )
        draft.notes[f"bookmark.last_id.{table}"] = draft.stored[table].bookmark
    return {table: draft.notes.get(f"last_id.{table}", 0) for table in tables}
