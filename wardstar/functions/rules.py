"""Validation rules for loading cleaned admissions: required values, string lengths and billing amount range."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardstar.schema import DATE_FIELDS, MAX_LENGTHS, NAME_DIMENSIONS

# The smallest amount that overflows DECIMAL(12, 2) when rounded to cents.
AMOUNT_OVERFLOW_THRESHOLD = 9_999_999_999.995


@dataclass(frozen=True)
class Rule:
    """A validation rule for one column. `broken_if` is a Spark SQL predicate: true on violation, never null."""

    name: str
    column: str
    broken_if: str

    @property
    def is_broken(self) -> Column:
        return F.expr(self.broken_if)


def required(column: str) -> Rule:
    return Rule("not_null", column, f"{column} IS NULL")


def length_limit(column: str) -> Rule:
    # Check the byte length first: it is already known, whereas counting characters requires a scan.
    max_length = MAX_LENGTHS[column]
    return Rule(
        "too_long",
        column,
        f"(octet_length({column}) > {max_length} AND length({column}) > {max_length}) IS TRUE",
    )


NOT_NULL_RULES = (
    required("patient_name"),
    Rule(
        "not_null", "billing_amount", "billing_amount IS NULL OR isnan(billing_amount)"
    ),
)
LOAD_RULES = (
    *NOT_NULL_RULES,
    *map(length_limit, MAX_LENGTHS),
    Rule(
        "out_of_range",
        "billing_amount",
        f"(abs(nanvl(billing_amount, 0)) >= {AMOUNT_OVERFLOW_THRESHOLD}D) IS TRUE",
    ),
)

# The initial load requires complete rows, so that each fact references a member of every dimension.
INITIAL_LOAD_RULES = (
    *LOAD_RULES,
    *(required(dimension.name_field) for dimension in NAME_DIMENSIONS),
    *map(required, DATE_FIELDS),
)

# A malformed file record has no usable values, so reject it as malformed and skip the other rules.
FILE_RULES = (
    Rule("malformed", "record", "malformed"),
    *(
        replace(rule, broken_if=f"NOT malformed AND ({rule.broken_if})")
        for rule in LOAD_RULES
    ),
)


def violates_any(rules: Sequence[Rule] = LOAD_RULES) -> Column:
    return F.expr(" OR ".join(f"({rule.broken_if})" for rule in rules))


def broken_rules(rules: Sequence[Rule] = LOAD_RULES) -> Column:
    """Return a row's violations as (rule_name, column_name) structs in rule order, or null if it has none."""
    violations = [
        F.expr(
            f"if({rule.broken_if}, struct('{rule.name}' AS rule_name, '{rule.column}' AS column_name), NULL)"
        )
        for rule in rules
    ]
    return F.when(violates_any(rules), F.array_compact(F.array(*violations)))
