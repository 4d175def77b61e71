"""Parse date strings and derive keys and labels from dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardstar.schema import ID

# Spark's cast alone would also accept "2025-1-5", a trailing time and year zero.
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(column: str) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is invalid."""
    text = F.col(column)
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def is_unparseable_date(column: str) -> Column:
    """Return whether the value fails to parse as an ISO date. Nulls do not count as unparseable."""
    return F.col(column).isNotNull() & parse_iso_date(column).isNull()


def date_id(date_col: Column | str) -> Column:
    """Return the calendar dimension key for a date, as a yyyyMMdd integer."""
    return (
        F.year(date_col).cast(ID) * 10_000
        + F.month(date_col) * 100
        + F.dayofmonth(date_col)
    )


def calendar_fields(date_col: Column | str) -> dict[str, Column]:
    """Return the calendar dimension columns derived from a date."""
    return {
        "date_id": date_id(date_col),
        "cal_year": F.year(date_col),
        "cal_month": F.month(date_col),
        "cal_day": F.dayofmonth(date_col),
        "cal_quarter": F.quarter(date_col),
    }


def format_year_month(
    year: Column | str = "cal_year", month: Column | str = "cal_month"
) -> Column:
    """Format a year and month as yyyy-MM, returning null if the year is null."""
    return F.when(F.isnotnull(year), F.format_string("%04d-%02d", year, month))


def arrival_sort_key() -> Column:
    """Return a numeric sort key that orders raw rows by `received_at`, then `row_no`.

    Spark can use hash aggregation on a numeric key, whereas min or max over a struct requires a sort.
    """
    microseconds = "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', received_at)"
    return F.expr(f"CAST({microseconds} AS DECIMAL(18)) * {2**64} + row_no")


def stay_days() -> Column:
    """Return the length of stay in days: negative if discharge precedes admission, null if either date is null."""
    return F.datediff("discharge_date", "date_of_admission")
