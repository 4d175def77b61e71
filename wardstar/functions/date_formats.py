"""Parse dates whose format is not known in advance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardstar.functions.names import strip

# Sentinel date format meaning "infer the format for each file".
INFERRED = "infer"

# Statuses for a date whose format differs from the rest of its column, and for one with ambiguous day/month order.
FORMAT_MISMATCH = "stray_format"
AMBIGUOUS = "ambiguous"

MONTH_NAMES = "January February March April May June July August September October November December".split()

# Two-digit years at or above this value map to the 1900s, as in POSIX.
CENTURY_PIVOT = "69"

_LONG_YEAR = "(?<year>(?!0000)[0-9]{4})"
_YEAR = "(?<year>(?!0000)[0-9]{4}|[0-9]{2})"
_MONTH = "(?<month>0?[1-9]|1[0-2])"
_MONTH_NAME = f"(?=(?<month>...))(?i:Sept|{'|'.join(f'{name}|{name[:3]}' for name in MONTH_NAMES)})"
_DAY = "(?<day>[0-9]{1,2})"

# Supported date formats as (regex, format template) pairs. Y in a template is a placeholder for yy or yyyy.
_DATE_PATTERNS = (
    (rf"{_LONG_YEAR}(?<gap>[-/.]){_MONTH}\k<gap>{_DAY}", "Y${gap}M${gap}d"),
    (rf"(?=[0-9]{{8}}){_LONG_YEAR}{_MONTH}{_DAY}", "YMMdd"),
    (rf"{_MONTH}(?<gap>[-/.]){_DAY}\k<gap>{_YEAR}", "M${gap}d${gap}Y"),
    (rf"{_DAY}(?<gap>[-/.]){_MONTH}\k<gap>{_YEAR}", "d${gap}M${gap}Y"),
    (rf"{_DAY}(?<gap>[-/. ]){_MONTH_NAME}\k<gap>{_YEAR}", "d${gap}MMM${gap}Y"),
    (
        rf"{_MONTH_NAME}(?<gap>[-/. ]){_DAY}(?<next>, |\k<gap>){_YEAR}",
        "MMM${gap}d${next}Y",
    ),
)
_MINUTES = r":[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?"
_ZONE = "(?:Z|[+-][0-9]{2}:?[0-9]{2})?"
_TIME_OF_DAY = rf"[ T](?:(?:[01]?[0-9]|2[0-3]){_MINUTES}{_ZONE}|(?:0?[1-9]|1[0-2]){_MINUTES} ?[AaPp][Mm])\z"


def strip_time_of_day(text: Column | str) -> Column:
    """Trim a date string and remove its time of day. An invalid time is left in place, so the date fails to parse."""
    return F.regexp_replace(strip(text), _TIME_OF_DAY, "")


def _parse_date_candidate(text: Column, pattern: str, template: str) -> Column:
    anchored = rf"\A{pattern}\z"
    year_first = F.regexp_replace(text, anchored, "${year}-${month}-${day}")
    has_century = text.rlike("[0-9]{4}")
    century = (
        F.when(has_century, "").when(year_first < CENTURY_PIVOT, "20").otherwise("19")
    )
    parsed_date = F.try_to_date(
        F.concat(century, year_first), "yyyy-MMM-d" if "MMM" in template else "yyyy-M-d"
    )
    date_format = F.replace(
        F.regexp_replace(text, anchored, template),
        F.lit("Y"),
        F.when(has_century, "yyyy").otherwise("yy"),
    )
    return F.when(
        text.rlike(anchored),
        F.struct(date_format.alias("format"), parsed_date.alias("day")),
    )


def readings(column: str) -> Column:
    """Return the valid (`format`, `day`) parse candidates for a column cleaned by `strip_time_of_day`.

    There are at most two: day-first and month-first. Leading zeros and the case or abbreviation of
    a month name do not affect the detected format.
    """
    candidates = F.array(
        *(
            _parse_date_candidate(F.col(column), *format_spec)
            for format_spec in _DATE_PATTERNS
        )
    )
    return F.filter(candidates, lambda candidate: candidate["day"].isNotNull())


def get_date_for_format(candidates: Column, date_format: Column) -> Column:
    """Return the date of the candidate from `readings` that matches `date_format`, or null if none does."""
    return F.get(
        F.filter(candidates, lambda candidate: candidate["format"] == date_format), 0
    )["day"]


def get_unambiguous_date(dates: Column | str) -> Column:
    """Return the only distinct date among the candidates, or null if there is none or more than one."""
    return F.when(F.array_min(dates) == F.array_max(dates), F.array_min(dates))
