"""Convert admissions to fact rows, and denormalize fact rows back into admissions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.amounts import to_cents
from wardstar.functions.dates import date_id, format_year_month, stay_days
from wardstar.operators.joins import (
    Lookup,
    prefilter_by_keys,
    find_hot_keys,
    lookup,
    lookup_all,
    disable_broadcast,
)
from wardstar.plans.warehouse.dimensions import rename_keys_to_fields
from wardstar.schema import (
    CALENDAR,
    DATE_IDS,
    DIMENSIONS,
    FACT_FIELDS,
    FACTS,
    FIELD_NAMES,
    FOREIGN_KEYS,
    Dimension,
)
from wardstar.sources.scratch import materialize
from wardstar.sources.tables import Tables

# Limits for the pushdown filter that lets a merge skip most existing facts. They affect I/O only, never results.
MIN_SKIPPED_DAYS = 7
MAX_SKIPPED_RANGES = 128


def _with_fact_values(admissions: DataFrame) -> DataFrame:
    """Replace both dates with calendar ids and round the billing amount to cents."""
    date_ids = {id_column: date_id(field) for field, id_column in DATE_IDS.items()}
    return admissions.withColumns(
        date_ids | {"billing_amount": to_cents("billing_amount")}
    ).drop(*DATE_IDS)


def to_facts(admissions: DataFrame, ids_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Replace natural keys and dates with ids, using each dimension's key-to-id mapping. Unmatched keys get a null id.

    If present, `admission_id` is preserved and must be unique and deterministic. Patient and doctor lookups then use
    only the key columns and their ids are joined back, so the rest of each row is shuffled once, without the names.
    """

    def build_lookup(dimension: Dimension, members: DataFrame) -> Lookup:
        has_composite_key = len(dimension.fields) > 1
        return Lookup(
            members,
            dimension.fields,
            nulls_match=has_composite_key,
            salted=dimension.grows,
        )

    primary_key = [name for name in admissions.columns if name == "admission_id"]
    deferred_dims = [
        dimension for dimension in DIMENSIONS if dimension.grows and primary_key
    ]
    # Join patients last: that lookup is the most likely to shuffle, and by then the other name columns are pruned.
    lookups = [
        build_lookup(dim, ids_by_table[dim.table])
        for dim in reversed(DIMENSIONS)
        if dim not in deferred_dims
    ]
    facts = lookup_all(_with_fact_values(admissions), lookups)
    hot_keys = find_hot_keys(admissions, [dim.fields for dim in deferred_dims])
    for dim in deferred_dims:
        resolved = lookup_all(
            admissions,
            [build_lookup(dim, disable_broadcast(ids_by_table[dim.table]))],
            hot_keys,
        )
        facts = facts.join(
            disable_broadcast(resolved.select(*primary_key, dim.id_column)),
            primary_key,
            "left",
        )
    return facts.select(*primary_key, *FOREIGN_KEYS, *FACT_FIELDS)


def _date_lookups(calendar: DataFrame, how: str) -> list[Lookup]:
    return [
        Lookup(
            calendar.select(
                F.col("date_id").alias(key), F.col("full_date").alias(field)
            ),
            [key],
            how,
        )
        for field, key in DATE_IDS.items()
    ]


def with_stay(facts: DataFrame, calendar: DataFrame, how: str = "left") -> DataFrame:
    """Add both dates and `stay_days`. An inner join keeps only facts with both dates in the calendar."""
    return lookup_all(facts, _date_lookups(calendar, how)).withColumn(
        "stay_days", stay_days()
    )


def with_period(facts: DataFrame, calendar: DataFrame, how: str = "inner") -> DataFrame:
    """Add the year, quarter and month of admission."""
    periods = calendar.select(
        F.col("date_id").alias("admission_date_id"),
        "cal_year",
        "cal_quarter",
        "cal_month",
    )
    return lookup(facts, periods, ["admission_date_id"], how)


def with_month(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add `year_month`, the admission date formatted as yyyy-MM, or null if the date is not in the calendar."""
    month = format_year_month(F.year("full_date"), F.month("full_date")).alias(
        "year_month"
    )
    return lookup(
        facts,
        calendar.select(F.col("date_id").alias("admission_date_id"), month),
        ["admission_date_id"],
    )


def join_dimensions(
    facts: DataFrame, tables: Tables, *dimensions: Dimension, how: str = "left"
) -> DataFrame:
    """Add the columns of the given dimensions."""
    lookups = [
        Lookup(tables[dim.table], [dim.id_column], how, salted=dim.grows)
        for dim in dimensions
    ]
    return lookup_all(facts, lookups)


def to_admissions(facts: DataFrame, tables: Tables) -> DataFrame:
    """Denormalize facts into `admission_id` and the 15 admission fields. Unmatched foreign keys give null fields."""
    lookups = [
        Lookup(
            rename_keys_to_fields(dim, tables[dim.table]),
            [dim.id_column],
            salted=dim.grows,
        )
        for dim in DIMENSIONS
    ]
    return lookup_all(facts, lookups + _date_lookups(tables[CALENDAR], "left")).select(
        "admission_id", *FIELD_NAMES
    )


def _admission_date_pushdown_filter(dates: DataFrame, calendar: DataFrame) -> Column:
    """Build a Parquet pushdown filter for the facts that excludes the longest date id ranges outside `dates`.

    An id missing from the calendar resolves to a null date, so if `dates` contains a null, ranges split at every gap.
    """
    target_dates = dates.toDF("full_date").distinct().withColumn("wanted", F.lit(True))
    date_id_window = Window.orderBy("date_id")
    gaps_before = F.col("date_id").cast("decimal(20)") - F.row_number().over(
        date_id_window
    )
    has_null = F.bool_or(F.isnull("full_date")).over(Window.partitionBy())
    skipped_ranges = (
        calendar.join(target_dates, "full_date", "full")
        .withColumns(
            {
                "wanted_before": F.count("wanted").over(date_id_window),
                "gaps_before": F.when(has_null, gaps_before),
            }
        )
        .filter(F.isnull("wanted"))
        .groupBy("wanted_before", "gaps_before")
        .agg(
            F.min("date_id").alias("low"),
            F.max("date_id").alias("high"),
            F.count("*").alias("days"),
        )
        .filter(F.col("days") >= MIN_SKIPPED_DAYS)
        .orderBy(F.desc("days"), "low")
        .take(MAX_SKIPPED_RANGES)
    )
    predicates = [
        f"(admission_date_id < {row.low} OR admission_date_id > {row.high})"
        for row in skipped_ranges
    ]
    return F.isnull("admission_date_id") | F.expr(" AND ".join(predicates) or "true")


def find_candidate_matches(incoming: DataFrame, tables: Tables) -> DataFrame:
    """Return facts that may match an incoming admission on both dates and the fact table's non-key columns."""
    facts, calendar = tables[FACTS], tables[CALENDAR]
    pruned = facts.filter(
        _admission_date_pushdown_filter(incoming.select("date_of_admission"), calendar)
    )
    return prefilter_by_keys(
        with_stay(pruned, calendar), incoming.select(*DATE_IDS, *FACT_FIELDS)
    ).select(*facts.columns)


def find_new_admissions(admissions: DataFrame, tables: Tables) -> DataFrame:
    """Return the distinct admissions, with amounts rounded to cents, that match no existing fact on all 15 fields."""
    incoming = admissions.select(*FIELD_NAMES).withColumn(
        "billing_amount", to_cents("billing_amount")
    )
    candidates = materialize(find_candidate_matches(incoming, tables))
    existing = to_admissions(candidates, tables)
    return (
        incoming.unionByName(existing, allowMissingColumns=True)
        .groupBy(*FIELD_NAMES)
        .agg(F.count("admission_id").alias("facts"))
        .filter(F.col("facts") == 0)
        .drop("facts")
    )
