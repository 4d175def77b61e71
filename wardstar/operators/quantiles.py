"""Exact quantiles of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.operators.frames import alias_columns
from wardstar.operators.joins import lookup
from wardstar.operators.ordering import with_running_totals
from wardstar.sources.scratch import materialize

# Each bin is about 0.1% wider than the last, so the full range of doubles needs fewer than 1.5 million bins.
BINS_PER_LOG_UNIT = 1_024


def _bin(value: Column) -> Column:
    """Map a value to a monotonically non-decreasing, log-scale bin index."""
    return F.rint(F.signum(value) * F.log1p(F.abs(value)) * BINS_PER_LOG_UNIT)


def _quantile_position(fraction: float) -> Column:
    """Return a quantile's zero-based position in its sorted group, as a decimal to stay exact for large counts."""
    return (F.col("_size") - 1).cast("decimal(15,0)") * F.lit(fraction).cast(
        "decimal(5,4)"
    )


def _covers_position(position: Column) -> Column:
    """Check whether `position` falls in the half-open range [`_below`, `_below` + `_count`)."""
    return (F.col("_below") <= position) & (
        position < F.col("_below") + F.col("_count")
    )


def with_bin(df: DataFrame, column: str) -> DataFrame:
    """Add `_bin`, the `build_histogram` bin for the row's value. Null values get a null bin."""
    return df.withColumn("_bin", _bin(F.col(column).cast("double")))


def _bin_non_null_rows(df: DataFrame, column: str) -> DataFrame:
    return with_bin(df.filter(F.isnotnull(column)), column)


def build_histogram(
    df: DataFrame, group_by: Sequence[str], column: str, *aggregates: Column
) -> DataFrame:
    """Compute `_count` and any extra aggregates per group and `_bin`. This is the first pass of `exact_quantiles`."""
    return (
        _bin_non_null_rows(df, column)
        .groupBy(*group_by, "_bin")
        .agg(F.count("*").alias("_count"), *aggregates)
    )


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    fractions: Mapping[str, float],
    histogram: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group with non-null values, with a linearly interpolated quantile per key of `fractions`.

    Spark's `percentile` keeps all distinct values of a group in one task's memory. Here, the first pass
    builds a histogram whose size is independent of the row count and finds the bins containing the target
    positions. The second pass runs a distributed sort on only those bins. Nulls are ignored, decimals stay exact,
    and fractions may have up to four decimal places. Pass `histogram` to reuse a `build_histogram` result.
    """
    value = F.col(column)
    group_window = Window.partitionBy(*group_by)
    target_positions = [
        round_fn(_quantile_position(fraction))
        for fraction in fractions.values()
        for round_fn in (F.floor, F.ceil)
    ]
    target_bins = (
        (build_histogram(df, group_by, column) if histogram is None else histogram)
        .withColumn(
            "_below",
            F.sum("_count").over(group_window.orderBy("_bin")) - F.col("_count"),
        )
        .withColumn("_size", F.sum("_count").over(group_window))
        .filter(reduce(or_, map(_covers_position, target_positions)))
        .select(*group_by, "_bin", "_below", "_size")
    )

    candidates = (
        lookup(
            _bin_non_null_rows(df, column),
            materialize(target_bins),
            [*group_by, "_bin"],
            "inner",
            nulls_match=True,
        )
        .groupBy(*group_by, "_bin", "_below", "_size", column)
        .agg(F.count("*").alias("_count"))
    )
    ranked = with_running_totals(
        candidates, [column], {"_in_bin": F.col("_count")}, [*group_by, "_bin"]
    )
    ranked = ranked.withColumn(
        "_below", F.col("_below") + F.col("_in_bin") - F.col("_count")
    )

    def interpolate(position: Column) -> Column:
        lower = F.max(F.when(_covers_position(F.floor(position)), value))
        upper = F.max(F.when(_covers_position(F.ceil(position)), value))
        weight = F.max(position % 1)
        return F.when(lower == upper, lower).otherwise(lower + (upper - lower) * weight)

    quantiles = {
        name: interpolate(_quantile_position(fraction))
        for name, fraction in fractions.items()
    }
    return ranked.groupBy(*group_by).agg(*alias_columns(quantiles))
