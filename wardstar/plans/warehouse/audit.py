"""Warehouse audits: table sizes, foreign keys and pre-publish integrity checks."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.errors import IntegrityError
from wardstar.functions.amounts import money_sum, zero_if_null
from wardstar.functions.dates import calendar_fields
from wardstar.operators.frames import explode_rows, alias_columns, union_all
from wardstar.operators.joins import prefilter_by_keys
from wardstar.schema import (
    AMOUNT,
    CALENDAR,
    DIMENSIONS,
    FACT_FIELDS,
    FACTS,
    FOREIGN_KEYS,
    ID_COLUMNS,
    MAX_LENGTHS,
)
from wardstar.session import run_concurrently
from wardstar.sources.store import Draft
from wardstar.sources.tables import Tables, create_local_df

logger = logging.getLogger(__name__)


def table_sizes(tables: Tables) -> DataFrame:
    """Return the row count and min and max id of each warehouse table, plus total billing for the fact table."""

    def select_metrics(name: str) -> DataFrame:
        amount = F.col("billing_amount") if name == FACTS else F.lit(None).cast(AMOUNT)
        values = {
            "table_name": name,
            "row": 1,
            "id": F.col(ID_COLUMNS[name]),
            "amount": amount,
        }
        return tables[name].select(*alias_columns(values))

    rows = union_all(map(select_metrics, ID_COLUMNS))
    # Placeholder rows keep empty tables in the result.
    placeholders = create_local_df(
        rows.sparkSession, [(name,) for name in ID_COLUMNS], "table_name string"
    )
    by_table = union_all([rows, placeholders]).groupBy("table_name")
    return by_table.agg(
        F.count("row").alias("row_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        money_sum("amount").alias("total_billing"),
    )


@contextmanager
def _suppress_read_errors(table: str) -> Iterator[None]:
    """Log and suppress errors caused by unreadable table files. Cluster failures still propagate."""
    try:
        yield
    except (AnalysisException, Py4JJavaError) as error:
        if isinstance(error, Py4JJavaError) and "FAILED_READ_FILE" not in str(error):
            raise
        logger.warning("table %s cannot be read and counts as empty", table)


def _probe_table(tables: Tables, name: str) -> tuple[str, int, int | None]:
    with _suppress_read_errors(name):
        if name in tables:
            return (
                name,
                *tables[name].agg(F.count("*"), F.max(ID_COLUMNS[name])).first(),
            )
    return name, 0, None


def status(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each table's row count and max id. Tables are read separately; unreadable ones are reported as empty."""
    sizes = run_concurrently(
        spark, [partial(_probe_table, tables, name) for name in ID_COLUMNS]
    )
    return create_local_df(
        spark, sizes, "table_name string, row_count long, max_id long"
    ).withColumn("has_data", F.col("row_count") > 0)


def has_facts(tables: Tables) -> bool:
    """Return whether the fact table is readable and non-empty. Reads at most one row."""
    with _suppress_read_errors(FACTS):
        return FACTS in tables and not tables[FACTS].isEmpty()
    return False


def audit_foreign_keys(facts: DataFrame, tables: Tables) -> DataFrame:
    """Report resolved, null and dangling references, unresolved billing and unused members for each foreign key."""
    refs = facts.unpivot(
        "billing_amount", list(FOREIGN_KEYS), "column_name", "id"
    ).withColumn("is_fact", F.lit(True))
    members = [
        tables[table].select(
            *alias_columns(
                {
                    "column_name": column,
                    "id": F.col(ID_COLUMNS[table]),
                    "is_member": True,
                }
            )
        )
        for column, table in FOREIGN_KEYS.items()
    ]
    # Placeholder rows keep a foreign key in the result even when its fact and dimension tables are both empty.
    placeholders = create_local_df(
        facts.sparkSession, [(column,) for column in FOREIGN_KEYS], "column_name string"
    )
    id_stats = (
        union_all([refs, *members, placeholders])
        .groupBy("column_name", "id")
        .agg(
            F.count("is_fact").alias("facts"),
            F.sum("billing_amount").alias("billing"),
            (F.count("is_member") > 0).alias("is_member"),
        )
    )
    is_member = F.col("is_member")
    is_null = F.isnull("id")
    conditions = {
        "resolved": is_member,
        "null_ids": is_null,
        "dangling_ids": ~is_member & ~is_null,
    }
    return id_stats.groupBy("column_name").agg(
        *(
            F.sum(F.when(condition, F.col("facts")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ),
        zero_if_null(money_sum(F.when(~is_member, F.col("billing")))).alias(
            "unresolved_billing"
        ),
        F.count_if(is_member & (F.col("facts") == 0)).alias("unused_members"),
    )


def _row_rules(table: str) -> dict[tuple[str, str], Column]:
    """Return the violation conditions for a table's row-level constraints, keyed by (rule, column)."""
    rules, columns = {}, {}
    if table == FACTS:
        required_column, columns = "billing_amount", {
            field: field for field in FACT_FIELDS
        }
    elif table == CALENDAR:
        required_column, derived = "full_date", calendar_fields("full_date")
        rules = {
            ("matches_date", name): ~F.col(name).eqNullSafe(value)
            for name, value in derived.items()
        }
    else:
        (dimension,) = (dim for dim in DIMENSIONS if dim.table == table)
        required_column, columns = dimension.name_column, dimension.columns
    max_lengths = {
        column: MAX_LENGTHS[field]
        for field, column in columns.items()
        if field in MAX_LENGTHS
    }
    rules |= {
        ("too_long", column): F.length(column) > limit
        for column, limit in max_lengths.items()
    }
    return {
        ("not_null", name): F.isnull(name)
        for name in (ID_COLUMNS[table], required_column)
    } | rules


def audit_constraints(tables: Tables) -> DataFrame:
    """Count constraint violations, since file storage does not enforce constraints. Zero counts are included.

    For ids and natural keys, each duplicate after the first occurrence counts as a violation.
    """

    def count_violations(
        table: str, df: DataFrame, counts: Mapping[tuple[str, str], Column]
    ) -> DataFrame:
        return df.select(
            explode_rows(
                {
                    "table_name": table,
                    "rule_name": rule,
                    "column_name": column,
                    "violations": violations,
                }
                for (rule, column), violations in counts.items()
            )
        )

    existing_tables = [table for table in ID_COLUMNS if table in tables]
    keys = [(table, [ID_COLUMNS[table]]) for table in existing_tables]
    keys += [
        (dim.table, list(dim.columns.values()))
        for dim in DIMENSIONS
        if dim.table in existing_tables
    ]
    duplicate_count = zero_if_null(F.sum(F.col("count") - 1))
    uniqueness_checks = [
        count_violations(
            table,
            tables[table].groupBy(*key).count(),
            {("unique", ",".join(key)): duplicate_count},
        )
        for table, key in keys
    ]
    row_checks = [
        count_violations(
            table,
            tables[table],
            {
                rule: F.count_if(violated)
                for rule, violated in _row_rules(table).items()
            },
        )
        for table in existing_tables
    ]
    return union_all(uniqueness_checks + row_checks)


def verify_new_fact_integrity(draft: Draft) -> None:
    """Raise `IntegrityError` unless every primary and foreign key in the new facts identifies exactly one row.

    Validates the data as written. Existing facts are skipped because new fact ids start above their maximum.
    """
    new_facts = draft.added(FACTS)
    tables = list(ID_COLUMNS)

    def build_key(table: str, column: str) -> dict:
        return {"table_no": tables.index(table), "id": F.col(column)}

    def get_member_ids(table: str) -> DataFrame:
        ids = draft[table].select(ID_COLUMNS[table])
        if any(dim.grows for dim in DIMENSIONS if dim.table == table):
            ids = prefilter_by_keys(ids, new_facts.select(ID_COLUMNS[table]))
        return ids.select(
            *alias_columns(build_key(table, ID_COLUMNS[table]) | {"rows": 1})
        )

    refs = [
        build_key(table, column) | {"rows": 0} for column, table in FOREIGN_KEYS.items()
    ]
    fact_keys = new_facts.select(
        explode_rows([build_key(FACTS, "admission_id") | {"rows": 1}, *refs])
    )
    ids = union_all(
        [fact_keys, *(get_member_ids(table) for table in tables if table != FACTS)]
    ).dropna()
    violations = (
        ids.groupBy("table_no", "id")
        .agg(F.sum("rows").alias("rows"))
        .filter(F.col("rows") != 1)
    )
    # Without orderBy, Spark would scan a few partitions at a time, and there are normally no violations to find.
    if violation := violations.orderBy("table_no", "id").first():
        raise IntegrityError(
            f"id {violation.id} belongs to {violation.rows} rows of {tables[violation.table_no]} instead of one"
        )
