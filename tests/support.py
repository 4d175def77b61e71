"""Test helpers for comparing results with DuckDB and building small test tables."""

from __future__ import annotations

import csv
import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wardstar.schema import FIELD_NAMES, HEADERS, SCHEMAS

# Disable automatic broadcast joins and AQE partition coalescing so small tables are planned like large ones.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    conn = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        if path.exists():
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
    return conn


def fetch_sql_rows(data_dir: str | Path, query: str) -> list[tuple]:
    with connect_duckdb(data_dir) as conn:
        return conn.sql(query).fetchall()


def _sort_key(row: Sequence) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        (math.isnan(value), value) for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, tolerating floating-point error caused by summation order."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: DataFrame, data_dir: str | Path, query: str) -> None:
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(query)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())


def compute_exact_page_rank(
    nodes: Sequence[int], edges: Iterable[Sequence[int]], damping: float = 0.85
) -> dict[int, float]:
    """Compute PageRank from (source, target, weight) edges by solving the linear system directly."""
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[nodes.index(target), nodes.index(source)] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
            ).tolist(),
        )
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_query_plan(rows: DataFrame) -> str:
    """Return the formatted query plan from the JVM, since capturing `explain` output is not thread-safe."""
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


def create_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Create an Arrow table with the named table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def create_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def append_parquet_file(
    data_dir: Path, table_name: str, rows: Iterable[Mapping]
) -> None:
    """Add a Parquet part file to the table's directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(
    data_dir: Path, tables: Mapping[str, Sequence[Mapping]], files: int = 1
) -> str:
    """Write every table in `SCHEMAS` to `data_dir` and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        for part in range(files):
            append_parquet_file(
                data_dir, table_name, tables.get(table_name, [])[part::files]
            )
    return str(data_dir)


def make_staging_row(**overrides: object) -> dict:
    """Build a valid, cleaned admission row. All people and places are fictional."""
    return {
        "patient_name": "Velmo Brask",
        "age": 40,
        "gender": "Female",
        "blood_type": "A+",
        "medical_condition": "Yapuritis",
        "date_of_admission": date(2024, 3, 1),
        "doctor": "Tuvin Sold",
        "hospital": "Kelwick Clinic",
        "insurance_provider": "Gwet Mutual",
        "billing_amount": 100.0,
        "room_number": 12,
        "admission_type": "Planned",
        "discharge_date": date(2024, 3, 5),
        "medication": "Drunavol",
        "test_results": "Normal",
    } | overrides


def raw(row_no: int, **overrides: object) -> dict:
    """Build the raw version of the `make_staging_row` admission, with string dates and ingestion metadata."""
    dates = {"date_of_admission": "2024-03-01", "discharge_date": "2024-03-05"}
    return (
        {"row_no": row_no, "batch_id": 1, "received_at": datetime(2025, 1, 1)}
        | make_staging_row(**dates)
        | overrides
    )


def make_csv_text(
    rows: Iterable[Mapping],
    columns: Sequence[str] = FIELD_NAMES,
    **writer_options: object,
) -> str:
    """Serialize admission rows to CSV text with the given columns."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, **writer_options)
    writer.writerow(HEADERS.get(name, name) for name in columns)
    writer.writerows([row.get(name) for name in columns] for row in rows)
    return buffer.getvalue()


def make_upload_row(upload_id: int, text: str, **overrides: object) -> dict:
    received_at = datetime(2025, 1, 1) + timedelta(hours=upload_id)
    return {
        "upload_id": upload_id,
        "file_name": "ward.csv",
        "received_at": received_at,
        "csv_text": text,
    } | overrides
