"""Row numbering, running totals and lag, without moving all rows into a single window partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstar.functions.amounts import zero_if_null
from wardstar.operators.frames import alias_columns
from wardstar.operators.joins import join_on, lookup
from wardstar.sources.scratch import materialize
from wardstar.sources.stored_rows import StoredRows

SortOrder = Sequence[Column | str]


def top_rows(df: DataFrame, order_by: SortOrder, limit: int) -> DataFrame:
    """Return the top `limit` rows with their rank as `place`. Each task emits only its local top rows."""
    top_n = df.orderBy(*order_by).limit(limit)
    return top_n.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def number_stored_rows(
    spark: SparkSession, stored: StoredRows, name: str, after: int = 0
) -> DataFrame:
    """Assign consecutive numbers to rows stored as Parquet, starting at `after + 1`.

    Each number is derived from the row's index in its file plus the row count of all preceding files.
    This needs no sort and is deterministic across task retries.
    """
    df = stored.read(spark)
    if not stored.folders:
        return df.select(F.lit(None).cast("long").alias(name), "*")
    indexed = df.selectExpr(
        "*",
        "_metadata.file_path AS _file",
        f"_metadata.row_index + {after + 1}L AS _row",
    )
    if len(df.inputFiles()) <= 1:
        return indexed.select(F.col("_row").alias(name), *df.columns)
    preceding_count = F.sum("count").over(Window.orderBy("_file")) - F.col("count")
    file_offsets = materialize(
        indexed.groupBy("_file")
        .count()
        .select("_file", preceding_count.alias("_earlier"))
    )
    row_number = (F.col("_earlier") + F.col("_row")).alias(name)
    return lookup(indexed, file_offsets, ["_file"]).select(row_number, *df.columns)


def with_global_row_number(df: DataFrame, order_by: SortOrder, name: str) -> DataFrame:
    """Add a global row number starting at 1, using one distributed sort. `order_by` must be unique.

    Rows are numbered within each partition, then offset by the row count of all preceding partitions.
    """
    id_columns = {
        "_slice": F.spark_partition_id(),
        name: F.monotonically_increasing_id(),
    }
    ordered = materialize(df.orderBy(*order_by).withColumns(id_columns))
    cumulative_count = F.sum(F.count("*")).over(Window.orderBy("_slice"))
    offsets = ordered.groupBy("_slice").agg(
        (cumulative_count - F.max(name)).alias("_shift")
    )
    return (
        _with_partition_carry(ordered, offsets, [])
        .withColumn(name, F.col(name) + F.col("_shift"))
        .drop("_slice", "_shift")
    )


def range_partition(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Split rows into similarly sized range partitions, identified by `_slice`. Large groups span several.

    Partition boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    return materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )


def _with_partition_carry(
    partitioned: DataFrame, carryover: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Join each row to the values its group carries over from preceding partitions.

    Only a partition's first group can start in an earlier one, so at most one row per partition is broadcast.
    """
    return join_on(partitioned, F.broadcast(carryover), ["_slice", *group_by])


def with_running_totals(
    df: DataFrame,
    order_by: SortOrder,
    totals: Mapping[str, Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum column, including the current row, for each name and expression in `totals`.

    `order_by` must be unique within a group. Null values count as zero.
    """
    partitioned = range_partition(df, group_by, order_by)
    carry_columns = {name: f"_carry_{name}" for name in totals}
    preceding_partitions = (
        Window.partitionBy(*group_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        partitioned.groupBy("_slice", *group_by)
        .agg(
            *alias_columns(
                {carry_columns[name]: F.sum(value) for name, value in totals.items()}
            )
        )
        .withColumns(
            {
                column: F.sum(column).over(preceding_partitions)
                for column in carry_columns.values()
            }
        )
        .withColumn("_continued", F.count("*").over(preceding_partitions) > 0)
        .filter("_continued")
        .drop("_continued")
    )
    running_window = (
        Window.partitionBy("_slice", *group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: zero_if_null(F.sum(value).over(running_window))
        + zero_if_null(carry_columns[name])
        for name, value in totals.items()
    }
    return (
        _with_partition_carry(partitioned, carryover, group_by)
        .withColumns(sums)
        .drop("_slice", *carry_columns.values())
    )


def with_previous_row(
    df: DataFrame,
    order_by: Sequence[str],
    columns: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a `previous` struct with the preceding row's `columns`, or null for the first row of a group.

    Rows are sorted ascending by `order_by`, which must be unique within a group.
    """
    partitioned = range_partition(df, group_by, order_by)
    values = F.struct(*columns)
    carryover = (
        partitioned.groupBy("_slice")
        .agg(
            F.max_by(
                F.struct(*group_by, values.alias("_carry")),
                F.struct(*group_by, *order_by),
            ).alias("last")
        )
        .select(
            F.lead("_slice").over(Window.orderBy("_slice")).alias("_slice"), "last.*"
        )
    )
    local_lag = F.lag(values).over(
        Window.partitionBy("_slice", *group_by).orderBy(*order_by)
    )
    with_carry = _with_partition_carry(partitioned, carryover, group_by)
    return with_carry.withColumn("previous", F.coalesce(local_lag, "_carry")).drop(
        "_slice", "_carry"
    )
