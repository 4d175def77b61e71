"""Data quality checks for raw admissions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.amounts import zero_if_null
from wardstar.functions.dates import is_unparseable_date
from wardstar.functions.fingerprints import admission_fingerprint
from wardstar.functions.names import (
    has_dangling_and,
    has_title,
    opening_titles,
    suffixes,
)
from wardstar.operators.frames import explode_rows
from wardstar.operators.joins import with_group_aggregates
from wardstar.plans.cleaning.steps import nan_as_missing
from wardstar.schema import DATE_FIELDS, FIELD_NAMES, PERSON_FIELDS


def _quality_checks() -> dict[tuple[str, str], Column]:
    """Map each (finding, column) pair to a predicate that is true for rows with that issue."""
    return {
        **{("missing", name): F.isnull(name) for name in FIELD_NAMES},
        **{("title_prefix", name): has_title(name) for name in PERSON_FIELDS},
        ("negative", "billing_amount"): F.col("billing_amount") < 0,
        ("comma", "hospital"): F.col("hospital").contains(","),
        ("edge_and", "hospital"): has_dangling_and("hospital"),
        **{
            ("unreadable_date", name): is_unparseable_date(name) for name in DATE_FIELDS
        },
    }


def quality_report(raw: DataFrame) -> DataFrame:
    """Return a count for each finding and column, including zero counts, in a single scan.

    Counting duplicates requires a shuffle. To keep it small, each row is reduced to its fingerprint,
    a bitmask of failed checks and its suffix counts.
    """
    checks = _quality_checks()
    bitmask = sum(
        F.when(predicate, 1 << bit).otherwise(0)
        for bit, predicate in enumerate(checks.values())
    )
    suffix_counts = [F.array_size(suffixes(name)).alias(name) for name in PERSON_FIELDS]
    grouped_df = (
        nan_as_missing(raw)
        .groupBy(admission_fingerprint(), bitmask.alias("problems"), *suffix_counts)
        .count()
    )
    row_count = F.col("count")
    finding_counts = {
        ("row_count", "all"): row_count,
        ("duplicate", "all"): row_count - 1,
        **{
            check: row_count * F.getbit("problems", F.lit(bit))
            for bit, check in enumerate(checks)
        },
        **{("suffix", name): row_count * F.col(name) for name in PERSON_FIELDS},
    }
    return grouped_df.select(
        explode_rows(
            {
                "finding": finding,
                "column_name": column,
                "n": zero_if_null(F.sum(count_expr)),
            }
            for (finding, column), count_expr in finding_counts.items()
        )
    )


def _match_frequencies(
    raw: DataFrame,
    columns: Sequence[str],
    extract_matches: Callable[[str], Column],
    output_column: str,
) -> DataFrame:
    counts_df = (
        raw.unpivot([], list(columns), "column_name", "text")
        .select("column_name", F.explode(extract_matches("text")).alias(output_column))
        .groupBy("column_name", output_column)
        .agg(F.count("*").alias("n"))
    )
    return with_group_aggregates(
        counts_df, ["column_name"], F.sum("n").alias("column_total")
    )


def title_frequencies(
    raw: DataFrame, columns: Sequence[str] = PERSON_FIELDS
) -> DataFrame:
    """Count each abbreviated name prefix, including those the cleaning step does not recognize."""
    return _match_frequencies(raw, columns, opening_titles, "title")


def suffix_frequencies(
    raw: DataFrame, columns: Sequence[str] = PERSON_FIELDS
) -> DataFrame:
    """Count each spelling of a professional or generational suffix."""
    return _match_frequencies(raw, columns, suffixes, "suffix")
