"""Per-file date format inference."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.amounts import zero_if_null
from wardstar.functions.date_formats import (
    AMBIGUOUS,
    FORMAT_MISMATCH,
    get_date_for_format,
    strip_time_of_day,
    get_unambiguous_date,
    readings,
)
from wardstar.operators.frames import alias_columns
from wardstar.operators.joins import lookup
from wardstar.schema import DATE_FIELDS
from wardstar.sources.scratch import materialize


def _readings(field: str) -> Column:
    return F.col(f"{field}_readings")


def _parse_unambiguous_date(field: str) -> Column:
    return get_unambiguous_date(_readings(field)["day"])


def _format_candidates(field: str, other_field: str, sign: int) -> Column:
    """Return each format that parses a field, whether it is the only match, and the implied length of stay."""

    def build_candidate(parse_result: Column) -> Column:
        other_date = F.coalesce(
            get_date_for_format(_readings(other_field), parse_result["format"]),
            _parse_unambiguous_date(other_field),
        )
        stay_days = sign * F.datediff(other_date, parse_result["day"])
        is_only_match = F.size(_readings(field)) == 1
        return F.struct(
            *alias_columns(
                {
                    "field": field,
                    "format": parse_result["format"],
                    "alone": is_only_match,
                    "stay": stay_days,
                }
            )
        )

    return F.transform(_readings(field), build_candidate)


def _select_best_formats(records: DataFrame, file_column: str) -> DataFrame:
    """Select the best `format` per file and date field, flagged `proven` if some value parses only in that format.

    The best format parses the most values of the field. Ties, such as day-first versus month-first, are broken by
    most values parsed in the other field, then fewest negative stays, then shortest stays, then month-first.
    """
    scores = (
        records.select(
            file_column,
            F.inline(
                F.concat(
                    _format_candidates(*DATE_FIELDS, 1),
                    _format_candidates(*DATE_FIELDS[::-1], -1),
                )
            ),
        )
        .groupBy(file_column, "format")
        .agg(
            *(
                F.count_if(F.col("field") == field).alias(field)
                for field in DATE_FIELDS
            ),
            F.count("*").alias("both"),
            F.bool_or("alone").alias("proven"),
            F.count_if(F.col("stay") < 0).alias("reversed"),
            zero_if_null(F.sum(F.abs("stay"))).alias("days"),
        )
    )

    def select_format(field: str) -> Column:
        sort_key = F.struct(-F.col(field), -F.col("both"), "reversed", "days", "format")
        return F.min_by(
            F.struct("format", "proven"), F.when(F.col(field) > 0, sort_key)
        ).alias(f"{field}_best")

    return scores.groupBy(file_column).agg(*map(select_format, DATE_FIELDS))


def with_inferred_dates(parsed: DataFrame, file_column: str) -> DataFrame:
    """Add an `inferred` struct: both dates parsed in the formats inferred per file, those formats and a `status`.

    The status is the first of these that applies:
    - unreadable: a value is not a valid date and time, or does not match its column's format and is ambiguous;
    - stray_format: a value does not match its column's format, but was converted because it is unambiguous;
    - ambiguous: day and month could be swapped, and no value in the file determines their order;
    - missing; ok.
    """
    candidate_columns = {field: f"{field}_readings" for field in DATE_FIELDS}
    records = materialize(
        parsed.withColumns(
            {
                column: strip_time_of_day(field)
                for field, column in candidate_columns.items()
            }
        ).withColumns(
            {column: readings(column) for column in candidate_columns.values()}
        )
    )

    def parse_with_file_format(field: str) -> Column:
        return get_date_for_format(_readings(field), F.col(f"{field}_best.format"))

    def parse_with_fallback(field: str) -> Column:
        return F.coalesce(parse_with_file_format(field), _parse_unambiguous_date(field))

    def any_date_matches(predicate: Callable[[str], Column]) -> Column:
        admission_matches, discharge_matches = (
            F.isnotnull(field) & predicate(field) for field in DATE_FIELDS
        )
        return admission_matches | discharge_matches

    status = (
        F.when(
            any_date_matches(lambda field: parse_with_fallback(field).isNull()),
            "unreadable",
        )
        .when(
            any_date_matches(lambda field: parse_with_file_format(field).isNull()),
            FORMAT_MISMATCH,
        )
        .when(
            any_date_matches(
                lambda field: _parse_unambiguous_date(field).isNull()
                & ~F.col(f"{field}_best.proven")
            ),
            AMBIGUOUS,
        )
        .when(F.concat(*DATE_FIELDS).isNull(), "missing")
        .otherwise("ok")
    )
    formats = {
        f"{field}_format": F.col(f"{field}_best.format") for field in DATE_FIELDS
    }
    inferred = F.struct(
        *alias_columns(
            {field: parse_with_fallback(field) for field in DATE_FIELDS}
            | formats
            | {"status": status}
        )
    )
    with_formats = lookup(
        records,
        materialize(_select_best_formats(records, file_column)),
        [file_column],
        salted=True,
    )
    return with_formats.select(*parsed.columns, inferred.alias("inferred"))
