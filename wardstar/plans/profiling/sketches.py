"""Approximate profiles. Each runs in a single pass with fixed memory and shuffles only the sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.dates import parse_iso_date
from wardstar.functions.fingerprints import row_hash
from wardstar.operators.frames import explode_rows, alias_columns
from wardstar.plans.cleaning.steps import standardise_hospital, standardise_people
from wardstar.plans.profiling.columns import numeric_value
from wardstar.schema import CALENDAR, DATE_FIELDS, DIMENSIONS, NUMERIC_FIELDS, Dimension

NAME_FIELDS = ("patient_name", "doctor", "hospital", "medical_condition", "medication")

# 2**14 registers give distinct counts a standard error of about 0.8 %.
HLL_LG_CONFIG_K = 14


def estimate_percentiles(
    df: DataFrame,
    columns: Sequence[str] = NUMERIC_FIELDS,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    relative_error: float = 0.0002,
) -> DataFrame:
    """Estimate each column's percentiles with a rank error of at most `relative_error` times the count."""
    fractions = [pct / 100 for pct in percentiles]
    summaries_df = df.select(
        explode_rows(
            {
                "column_name": name,
                "n": F.count(numeric_value(name)),
                "estimates": F.percentile_approx(
                    numeric_value(name), fractions, math.ceil(1 / relative_error)
                ),
            }
            for name in columns
        )
    )
    return summaries_df.select(
        "column_name",
        explode_rows(
            {"pct": pct, "n": F.col("n"), "estimate": F.get("estimates", i)}
            for i, pct in enumerate(percentiles)
        ),
    )


def _member_hash(dimension: Dimension) -> Column:
    return F.when(F.isnotnull(dimension.name_field), row_hash(dimension.fields))


def estimate_dimension_sizes(raw: DataFrame) -> DataFrame:
    """Estimate each dimension's cardinality after cleaning, using HyperLogLog sketches."""
    sketches = {
        dimension.table: F.hll_sketch_agg(_member_hash(dimension), HLL_LG_CONFIG_K)
        for dimension in DIMENSIONS
    }
    date_sketches = [
        F.hll_sketch_agg(F.unix_date(parse_iso_date(name)), HLL_LG_CONFIG_K)
        for name in DATE_FIELDS
    ]
    sketches[CALENDAR] = F.hll_union(*date_sketches)
    return (
        standardise_hospital(standardise_people(raw))
        .agg(
            *alias_columns(
                {
                    table: F.hll_sketch_estimate(sketch)
                    for table, sketch in sketches.items()
                }
            )
        )
        .unpivot([], list(sketches), "table_name", "estimate")
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str] = NAME_FIELDS, min_support: float = 0.005
) -> DataFrame:
    """Return all values with a relative frequency of at least `min_support`, and none below 80% of that threshold.

    A frequent-items sketch with k counters has an error of at most 3.5 / k of the row count. The sketch is sized
    for an error below a tenth of `min_support`, and the cutoff is `min_support` minus that error.
    """
    max_error = min_support / 10
    cutoff = min_support - max_error
    max_items = math.ceil(2 / min_support)
    num_counters = math.ceil(3.5 / max_error)
    sketches_df = df.select(
        explode_rows(
            {
                "column_name": name,
                "all_rows": F.count("*"),
                "items": F.call_function(
                    "approx_top_k", F.col(name), F.lit(max_items), F.lit(num_counters)
                ),
            }
            for name in columns
        )
    )
    return (
        sketches_df.select(
            "column_name", "all_rows", F.inline("items").alias("raw_value", "estimate")
        )
        .filter(
            F.isnotnull("raw_value") & (F.col("estimate") >= cutoff * F.col("all_rows"))
        )
        .drop("all_rows")
    )
