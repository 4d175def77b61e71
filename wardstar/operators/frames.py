"""Helpers for reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def alias_columns(columns: Mapping[str, object]) -> list[Column]:
    """Return each column or literal in the mapping as a column aliased to its key."""
    return [F.lit(value).alias(name) for name, value in columns.items()]


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Build an expression that explodes each input row into the given rows, e.g. one per profiled column."""
    return F.inline(F.array(*(F.struct(*alias_columns(row)) for row in rows)))
