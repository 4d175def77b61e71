"""Column expressions for monetary amounts and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardstar.schema import AMOUNT, DOUBLE, TOTAL_AMOUNT


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def nan_to_null(value: Column | str) -> Column:
    return F.nanvl(value, F.lit(None).cast(DOUBLE))


def to_cents(amount: Column | str) -> Column:
    """Cast an amount to the warehouse's decimal type, returning null on NaN or overflow.

    The double's shortest decimal representation is rounded half away from zero, so 1.005 becomes 1.01.
    """
    return _to_column(amount).try_cast(AMOUNT)


def money_sum(amount: Column | str) -> Column:
    """Return an exact sum with a fixed decimal type, so re-aggregation does not widen it."""
    return F.sum(amount).cast(TOTAL_AMOUNT)


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is zero."""
    return F.try_divide(
        _to_column(numerator).cast(DOUBLE), _to_column(denominator).cast(DOUBLE)
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    return ratio(_to_column(numerator) * 100, denominator)
