"""DataFrame cleaning transformations and the pipeline that chains them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from wardstar.functions.amounts import nan_to_null
from wardstar.functions.date_formats import INFERRED, FORMAT_MISMATCH
from wardstar.functions.dates import parse_iso_date, stay_days
from wardstar.functions.names import clean_hospital_name, clean_person_name
from wardstar.operators.copies import split_duplicate_candidates
from wardstar.schema import DATE_FIELDS, FIELD_NAMES, PERSON_FIELDS


def standardise_people(
    rows: DataFrame, columns: Sequence[str] = PERSON_FIELDS
) -> DataFrame:
    return rows.withColumns({name: clean_person_name(name) for name in columns})


def standardise_hospital(rows: DataFrame) -> DataFrame:
    return rows.withColumn("hospital", clean_hospital_name("hospital"))


def nan_as_missing(rows: DataFrame) -> DataFrame:
    """Replace NaN billing amounts with null so that both count as missing when rows are compared."""
    return rows.withColumn("billing_amount", nan_to_null("billing_amount"))


def drop_repeats(
    rows: DataFrame, position: str | None = "row_no", within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate rows on the 15 fields and the `within` columns.

    Keeps each group's minimum `position`, if given, and stores the group size in `copies`. Only duplicate
    candidates are shuffled and compared. Finding them rescans `rows`, so materialize expensive inputs first.
    """
    keys = [*within, *FIELD_NAMES]
    order_cols = [position] if position else []
    hashable_keys = [
        name for name in keys if not isinstance(rows.schema[name].dataType, MapType)
    ]
    unique_df, candidates_df = split_duplicate_candidates(
        nan_as_missing(rows).select(*keys, *order_cols), hashable_keys
    )
    deduped_df = candidates_df.groupBy(*keys).agg(
        *(F.min(c).alias(c) for c in order_cols), F.count("*").alias("copies")
    )
    return unique_df.withColumn("copies", F.lit(1).cast("long")).unionByName(deduped_df)


def correct_negative_billing(rows: DataFrame) -> DataFrame:
    """Take the absolute value of billing amounts, since negatives are data entry errors, not refunds."""
    return rows.withColumn("billing_amount", F.abs("billing_amount"))


def _parse_date(column: str, date_format: str | None) -> Column:
    if date_format == INFERRED:
        return F.when(
            F.col("inferred.status") != FORMAT_MISMATCH, F.col(f"inferred.{column}")
        )
    return F.try_to_date(column, date_format) if date_format else parse_iso_date(column)


def convert_dates(rows: DataFrame, date_format: str | None = None) -> DataFrame:
    """Parse both date columns, using strict yyyy-MM-dd unless another pattern is given.

    The `INFERRED` format requires rows from `with_inferred_dates`; rows with a format mismatch are not parsed.
    If either date fails to parse, `unreadable_dates` preserves both original strings; otherwise it is null.
    """
    parsed_dates = {name: _parse_date(name, date_format) for name in DATE_FIELDS}
    parsed_df = rows.withColumns(
        {"unreadable_dates": F.struct(*DATE_FIELDS), **parsed_dates}
    )
    raw_dates = F.col("unreadable_dates")
    admission_failed, discharge_failed = (
        raw_dates[name].isNotNull() & F.isnull(name) for name in DATE_FIELDS
    )
    return parsed_df.withColumn(
        "unreadable_dates", F.when(admission_failed | discharge_failed, raw_dates)
    )


def clean(
    raw: DataFrame,
    position: str | None = "row_no",
    within: Sequence[str] = (),
    date_format: str | None = None,
) -> DataFrame:
    """Apply all cleaning steps. Only deduplication requires a shuffle.

    Step order affects the result: deduplication runs after person names are standardised but before amounts
    and hospitals are, so rows that differ only in a sign or a comma remain separate admissions.
    """
    if date_format == INFERRED:
        within = [*within, "inferred"]
    return (
        raw.transform(standardise_people)
        .transform(drop_repeats, position, within)
        .transform(correct_negative_billing)
        .transform(standardise_hospital)
        .transform(convert_dates, date_format)
    )


def with_stay_status(parsed_df: DataFrame) -> DataFrame:
    """Add the length of stay and a `status` (the first failed date check, or ok) to `convert_dates` output."""
    status = (
        F.when(F.isnotnull("unreadable_dates"), "unreadable")
        .when(F.isnull("stay_days"), "missing")
        .when(F.col("stay_days") < 0, "reversed")
        .otherwise("ok")
    )
    return parsed_df.withColumn("stay_days", stay_days()).withColumn("status", status)
