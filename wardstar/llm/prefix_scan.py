"""Distributed prefix scans over a whole table, computed from per-partition totals."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.operators.frames import union_all
from wardstar.sources.scratch import materialize

# An associative aggregate function, such as `F.sum` or `F.max`, and its input expression.
Scan = tuple[Callable[[str], Column], Column]


def partition_by_range(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition by `order_cols`. Rows with equal sort keys may be spread over adjacent partitions."""
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_cols, "_origin")
        .drop("_origin")
    )


def exclusive_scan(
    df: DataFrame,
    order_cols: Sequence[str],
    scans: Mapping[str, Scan],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a column per scan that aggregates all preceding rows in the same `within` group, or is 0 if there are none.

    The rows are range-partitioned, then materialized because the range bounds come from sampling. Only the
    per-partition totals are scanned centrally. Each partition's carry-in is then prepended as an extra row,
    so that each task can finish its own partition without a join or a broadcast.
    """
    values_df = df.withColumns(
        {name: value.cast("long") for name, (_, value) in scans.items()}
    )
    partitioned_df = materialize(
        partition_by_range(values_df, [*within, *order_cols]).withColumn(
            "_range", F.spark_partition_id()
        )
    )

    def aggregate_preceding(
        partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {
            name: agg_func(name).over(window) for name, (agg_func, _) in scans.items()
        }

    totals_df = partitioned_df.groupBy(*within, "_range").agg(
        *(scan[0](name).alias(name) for name, scan in scans.items())
    )
    carry_df = totals_df.withColumns(aggregate_preceding(within, ["_range"]))
    return (
        union_all(
            [
                partitioned_df.withColumn("_own", F.lit(True)),
                carry_df.withColumn("_own", F.lit(False)),
            ]
        )
        .withColumns(aggregate_preceding([*within, "_range"], ["_own", *order_cols]))
        .filter("_own")
        .fillna(0, list(scans))
        .drop("_range", "_own")
    )
