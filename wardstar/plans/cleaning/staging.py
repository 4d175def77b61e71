"""Validate cleaned rows and write the staging table, its CSV export and the quarantine tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.errors import RuleViolationError
from wardstar.functions.amounts import money_sum, to_cents, zero_if_null
from wardstar.functions.rules import LOAD_RULES, Rule, violates_any, broken_rules
from wardstar.operators.frames import explode_rows
from wardstar.schema import DATE_FIELDS, STAGING
from wardstar.sources.csv_export import write_csv_files
from wardstar.sources.csv_files import rename_headers_to_fields
from wardstar.sources.store import Draft, Snapshot
from wardstar.sources.stored_rows import StoredRows

CLEANED_CSV = "cleaned_csv"
REFUSED_ROWS = "refused_rows"
UNREADABLE_DATES = "unreadable_dates"

_METADATA_COLUMNS = (
    "copies",
    "unreadable_dates",
    "broken_rules",
    "malformed",
    "malformed_text",
    "inferred",
)


def _validation_status(df: DataFrame) -> Column:
    is_unparseable = (
        F.isnotnull("unreadable_dates")
        if "unreadable_dates" in df.columns
        else F.lit(False)
    )
    return (
        F.when(is_unparseable, "unreadable")
        .when(F.isnotnull("broken_rules"), "refused")
        .otherwise("accepted")
    )


@dataclass(frozen=True)
class ValidatedRows:
    """Cleaned rows, stored separately by validation status."""

    accepted: StoredRows
    refused: StoredRows
    unreadable: StoredRows

    def quarantine(self, draft: Draft, replace: bool = False) -> None:
        """Append invalid rows and their failure reasons to the quarantine tables, or overwrite if `replace` is set."""
        write = draft.replace if replace else draft.append
        write(REFUSED_ROWS, self.refused)
        write(UNREADABLE_DATES, self.unreadable)

    def tally(self, spark: SparkSession, *keys: str) -> DataFrame:
        """Reconcile raw rows into duplicate, bad-date, rejected and accepted counts, overall or by `keys`."""
        df = (self.accepted + self.refused + self.unreadable).read(spark)
        copies = F.col("copies") if "copies" in df.columns else F.lit(1)
        status = _validation_status(df)
        return df.groupBy(*keys).agg(
            zero_if_null(F.sum(copies)).alias("raw_rows"),
            zero_if_null(F.sum(copies - 1)).alias("repeats"),
            F.count_if(status == "unreadable").alias("bad_dates"),
            F.count_if(status == "refused").alias("refused"),
            F.count_if(status == "accepted").alias("accepted"),
            zero_if_null(
                money_sum(F.when(status == "accepted", to_cents("billing_amount")))
            ).alias("billing"),
        )

    def require_all_accepted(self, spark: SparkSession) -> None:
        """Raise `RuleViolationError` with a count per rule if any row failed validation."""
        violations = {}
        if self.refused.folders:
            by_rule = (
                self.refused.read(spark)
                .select(F.inline("broken_rules"))
                .groupBy("rule_name", "column_name")
            )
            violations |= {
                (rule, column): n for rule, column, n in by_rule.count().collect()
            }
        if self.unreadable.folders:
            count_exprs = [
                F.count_if(F.isnotnull(f"unreadable_dates.{name}") & F.isnull(name))
                for name in DATE_FIELDS
            ]
            failure_counts = self.unreadable.read(spark).agg(*count_exprs).first()
            violations |= {
                ("unreadable_date", name): n
                for name, n in zip(DATE_FIELDS, failure_counts)
                if n
            }
        if violations:
            raise RuleViolationError(violations)


def validate_rows(
    draft: Draft, cleaned_df: DataFrame, rules: Sequence[Rule] = LOAD_RULES
) -> ValidatedRows:
    """Split cleaned rows by validation status (accepted, refused or unreadable) in a single pass and write.

    Downstream steps read these files, so they all see the same rows and benefit from column pruning.
    """
    df = cleaned_df.withColumn("broken_rules", broken_rules(rules))
    return ValidatedRows(
        *draft.split(
            "screened",
            df,
            _validation_status(df),
            ("accepted", "refused", "unreadable"),
        )
    )


def stage(
    draft: Draft, cleaned_df: DataFrame, rules: Sequence[Rule] = LOAD_RULES
) -> ValidatedRows:
    """Overwrite the staging table with the cleaned rows, excluding those with unparseable dates."""
    validated_rows = validate_rows(draft, cleaned_df, rules)
    columns = [name for name in cleaned_df.columns if name not in _METADATA_COLUMNS]
    draft.replace(
        STAGING, (validated_rows.accepted + validated_rows.refused).keeping(columns)
    )
    return validated_rows


def export_csv(draft: Draft, staged: DataFrame) -> None:
    """Overwrite the CSV export with a folder of files written in parallel, each with a header row."""
    draft.replace(
        CLEANED_CSV, write_csv_files(staged, draft.store.new_folder(CLEANED_CSV))
    )


def read_exported_csv(snapshot: Snapshot) -> DataFrame:
    return rename_headers_to_fields(snapshot[CLEANED_CSV])


def count_violations(df: DataFrame, rules: Sequence[Rule] = LOAD_RULES) -> DataFrame:
    """Count the rows that violate each rule, including zero counts, and the rows that violate any rule."""
    conditions = {(rule.name, rule.column): rule.is_broken for rule in rules} | {
        ("any", "all"): violates_any(rules)
    }
    return df.select(
        explode_rows(
            {
                "rule_name": name,
                "column_name": column,
                "violations": F.count_if(condition),
            }
            for (name, column), condition in conditions.items()
        )
    )
