"""Recovery of rows that were quarantined because of their date format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.date_formats import (
    strip_time_of_day,
    get_unambiguous_date,
    readings,
)
from wardstar.functions.dates import is_unparseable_date
from wardstar.schema import DATE_FIELDS


def recover_dates(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that have an unparseable date, with unambiguous dates rewritten as yyyy-MM-dd.

    A value such as 03/02/2025 is resolved only if one interpretation would put discharge before admission.
    Unresolved values are left unchanged. `original_dates` preserves both input strings, and `status` is
    unreadable, ambiguous or recovered, in that order of precedence. Recovered rows can be loaded as usual.
    """
    admission_candidates, discharge_candidates = (
        F.col("readings")[name] for name in DATE_FIELDS
    )
    consistent_candidates = {
        "date_of_admission": F.filter(
            admission_candidates, lambda date: date <= F.array_max(discharge_candidates)
        ),
        "discharge_date": F.filter(
            discharge_candidates, lambda date: date >= F.array_min(admission_candidates)
        ),
    }
    repaired_columns = {}
    is_unparseable = F.lit(False)
    is_ambiguous = F.lit(False)
    for name in DATE_FIELDS:
        raw_value = F.col("original_dates")[name]
        candidates = F.col("readings")[name]
        resolved_date = F.coalesce(
            get_unambiguous_date(candidates),
            get_unambiguous_date(consistent_candidates[name]),
        )
        repaired_columns[name] = F.coalesce(resolved_date.cast("string"), raw_value)
        is_unparseable |= raw_value.isNotNull() & F.array_min(candidates).isNull()
        is_ambiguous |= raw_value.isNotNull() & resolved_date.isNull()
    status = (
        F.when(is_unparseable, "unreadable")
        .when(is_ambiguous, "ambiguous")
        .otherwise("recovered")
    )
    return (
        raw_df.filter(
            is_unparseable_date("date_of_admission")
            | is_unparseable_date("discharge_date")
        )
        .withColumns(
            {"original_dates": F.struct(*DATE_FIELDS)}
            | {name: strip_time_of_day(name) for name in DATE_FIELDS}
        )
        .withColumn(
            "readings",
            F.struct(*(readings(name)["day"].alias(name) for name in DATE_FIELDS)),
        )
        .withColumns(repaired_columns | {"status": status})
        .drop("readings")
    )
