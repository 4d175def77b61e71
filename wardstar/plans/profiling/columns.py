"""Profile a table's schema and column distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.amounts import nan_to_null, percent, ratio
from wardstar.functions.names import strip
from wardstar.operators.frames import explode_rows, alias_columns, union_all
from wardstar.operators.joins import with_group_aggregates
from wardstar.operators.quantiles import exact_quantiles, build_histogram
from wardstar.schema import DOUBLE, FIELD_NAMES, NUMERIC_FIELDS
from wardstar.sources.scratch import materialize
from wardstar.sources.tables import create_local_df

CATEGORY_FIELDS = (
    "gender",
    "blood_type",
    "admission_type",
    "test_results",
    "insurance_provider",
)
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def preview(
    raw_df: DataFrame, limit: int = 25, columns: Sequence[str] = FIELD_NAMES
) -> DataFrame:
    """Return the first `limit` raw records, ordered by `row_no`.

    The cutoff is computed from `row_no` alone, so the other columns are only read where matching rows are stored.
    """
    max_row_no = (
        raw_df.select("row_no")
        .orderBy("row_no")
        .limit(limit)
        .select(F.max("row_no"))
        .scalar()
    )
    return (
        raw_df.filter(F.col("row_no") <= max_row_no)
        .select("row_no", *columns)
        .orderBy("row_no")
        .limit(limit)
    )


def profile_columns(rows: DataFrame, columns: Sequence[str] = FIELD_NAMES) -> DataFrame:
    """Return each column's data type, non-null count and missing count in a single pass. NaN counts as missing."""
    dtypes = dict(rows.dtypes)
    non_null_counts = [
        F.count(nan_to_null(name) if dtypes[name] == "double" else name).alias(name)
        for name in columns
    ]
    return rows.agg(F.count("*").alias("row_count"), *non_null_counts).select(
        explode_rows(
            {
                "column_name": name,
                "field_no": position,
                "data_type": dtypes[name],
                "row_count": F.col("row_count"),
                "non_null": F.col(name),
                "missing": F.col("row_count") - F.col(name),
            }
            for position, name in enumerate(columns, start=1)
        )
    )


def numeric_value(column: str) -> Column:
    return nan_to_null(F.col(column).cast(DOUBLE))


def describe(rows: DataFrame, columns: Sequence[str] = NUMERIC_FIELDS) -> DataFrame:
    """Compute each numeric column's count, mean, sample standard deviation, min, max and exact quartiles.

    Takes two scans: the histogram used to locate the quartiles also collects per-bin moments, which are then pooled.
    """
    values_df = rows.select(
        explode_rows(
            {"column_name": name, "value": numeric_value(name)} for name in columns
        )
    )
    bin_aggs = {
        "n": F.count,
        "sum": F.sum,
        "variance": F.var_pop,
        "min_value": F.min,
        "max_value": F.max,
    }
    bins_df = materialize(
        build_histogram(
            values_df,
            ["column_name"],
            "value",
            *(fn("value").alias(n) for n, fn in bin_aggs.items()),
        )
    )
    column_window = Window.partitionBy("column_name")
    n = F.col("n")
    sum_of_squares = n * (
        F.col("variance") + F.pow(F.col("sum") / n - F.col("mean"), 2)
    )
    pooled_aggs = {
        "n": F.sum(n),
        "mean": F.max("mean"),
        "std": F.sqrt(ratio(F.sum(sum_of_squares), F.sum(n) - 1)),
    }
    moments_df = (
        bins_df.withColumn(
            "mean", F.sum("sum").over(column_window) / F.sum(n).over(column_window)
        )
        .groupBy("column_name")
        .agg(
            *alias_columns(
                pooled_aggs
                | {"min_value": F.min("min_value"), "max_value": F.max("max_value")}
            )
        )
    )
    quartiles_df = exact_quantiles(
        values_df, ["column_name"], "value", QUARTILES, bins_df
    )
    # Placeholder rows ensure that columns with no values still appear in the result.
    placeholders_df = create_local_df(
        rows.sparkSession, [(name, 0) for name in columns], "column_name string, n long"
    )
    summary_aggs = (
        F.max(name).alias(name)
        for name in (*pooled_aggs, "min_value", *QUARTILES, "max_value")
    )
    return (
        union_all([moments_df, quartiles_df, placeholders_df])
        .groupBy("column_name")
        .agg(*summary_aggs)
    )


def count_spellings(
    rows: DataFrame, columns: Sequence[str] = CATEGORY_FIELDS
) -> DataFrame:
    """Return value counts per column, with each value's most frequent variant ignoring case and padding."""
    counts_df = (
        rows.unpivot([], list(columns), "column_name", "raw_value")
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("n"))
        .withColumn("folded", strip(F.lower("raw_value")))
    )
    most_frequent = F.min_by("raw_value", F.struct(-F.col("n"), "raw_value")).alias(
        "usual_spelling"
    )
    row_count = rows.select(F.count("*")).scalar()
    return with_group_aggregates(
        counts_df, ["column_name", "folded"], most_frequent
    ).select(
        "column_name",
        "raw_value",
        "n",
        percent("n", row_count).alias("share_pct"),
        "usual_spelling",
    )
