"""Insert new dimension members. Existing members and their surrogate keys never change."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.dates import calendar_fields
from wardstar.functions.rules import violates_any, length_limit, required
from wardstar.operators.frames import explode_rows, union_all
from wardstar.operators.joins import prefilter_by_keys
from wardstar.operators.ordering import number_stored_rows
from wardstar.schema import (
    CALENDAR,
    DATE_FIELDS,
    MAX_LENGTHS,
    NAME_DIMENSIONS,
    PATIENT,
    Dimension,
)
from wardstar.session import run_concurrently
from wardstar.sources.scratch import write_scratch_partitions
from wardstar.sources.store import Draft
from wardstar.sources.stored_rows import StoredRows
from wardstar.sources.tables import Tables


def rename_keys_to_fields(dimension: Dimension, members: DataFrame) -> DataFrame:
    """Rename a dimension's natural key columns to the corresponding admission field names."""
    return members.withColumnsRenamed(
        {column: field for field, column in dimension.columns.items()}
    )


def ids_by_key(dimension: Dimension, members: DataFrame) -> DataFrame:
    """Return the minimum id per natural key, so duplicates from earlier loads cannot cause join fan-out."""
    by_key = rename_keys_to_fields(dimension, members).groupBy(*dimension.fields)
    return by_key.agg(F.min(dimension.id_column).alias(dimension.id_column))


def _match_keys_to_ids(
    keys: DataFrame, members: DataFrame, id_column: str
) -> DataFrame:
    """Return each distinct key with its minimum id, or a null id if it is not in the dimension.

    A single aggregation over the union of keys and members replaces a distinct and a join. Partial
    aggregation before the shuffle avoids skew from hot keys, and grouping is null-safe, so a patient
    with a null age is not reinserted on every load.
    """
    combined = union_all([keys, prefilter_by_keys(members, keys)])
    return combined.groupBy(*keys.columns).agg(F.min(id_column).alias(id_column))


def _is_valid_member(dimension: Dimension) -> Column:
    length_rules = (
        length_limit(name) for name in dimension.fields if name in MAX_LENGTHS
    )
    return ~violates_any([required(dimension.name_field), *length_rules])


def match_patients(staged: DataFrame, tables: Tables) -> DataFrame:
    """Return the distinct valid staged patients, each with its existing `patient_id` or null."""
    keys = staged.select(*PATIENT.fields).filter(_is_valid_member(PATIENT))
    return _match_keys_to_ids(keys, tables[PATIENT.table], PATIENT.id_column)


def match_names(staged: DataFrame, tables: Tables) -> DataFrame:
    """Match valid staged names to all name-only dimensions in one pass. Returns `table_name`, `name` and `id`."""
    names = {
        dim.table: F.when(_is_valid_member(dim), F.col(dim.name_field))
        for dim in NAME_DIMENSIONS
    }
    keys = staged.select(
        explode_rows(
            {"table_name": table, "name": name} for table, name in names.items()
        )
    ).dropna()
    members = union_all(
        tables[dim.table]
        .select(F.lit(dim.table), dim.name_column, dim.id_column)
        .toDF("table_name", "name", "id")
        for dim in NAME_DIMENSIONS
    )
    return _match_keys_to_ids(keys, members, "id")


def _add_members(
    draft: Draft,
    dimension: Dimension,
    after: int,
    known: StoredRows,
    unknown: StoredRows,
) -> DataFrame:
    """Assign ids to the `unknown` keys and append them. Both inputs and the result have key columns, then the id."""
    existing_ids = known.read(draft.spark).toDF(*dimension.fields, dimension.id_column)
    if not unknown.folders:
        return existing_ids
    new_members = number_stored_rows(
        draft.spark,
        unknown.keeping(unknown.schema.names[:-1]),
        dimension.id_column,
        after,
    )
    inserted = draft.append(dimension.table, new_members.toDF(*dimension.schema.names))
    return existing_ids.unionByName(
        rename_keys_to_fields(dimension, inserted.read(draft.spark))
    )


def merge_patients(
    draft: Draft, staged: DataFrame, last_ids: Mapping[str, int]
) -> DataFrame:
    """Insert new staged patients into the dimension, skipping those with no name or a field over its length limit.

    Returns the id of every valid staged key. This is all the fact load needs, and often far smaller than the dimension.
    """
    partitions = write_scratch_partitions(
        match_patients(staged, draft), F.isnull(PATIENT.id_column), ("false", "true")
    )
    return _add_members(draft, PATIENT, last_ids[PATIENT.table], *partitions)


def merge_names(
    draft: Draft, staged: DataFrame, last_ids: Mapping[str, int]
) -> dict[str, DataFrame]:
    """Insert new members into all name-only dimensions, as in `merge_patients`, and return the ids by table."""
    label = F.concat_ws(
        "-", "table_name", F.when(F.isnull("id"), "unknown").otherwise("known")
    )
    labels = [
        f"{dim.table}-{state}"
        for dim in NAME_DIMENSIONS
        for state in ("known", "unknown")
    ]
    partitions = (
        part.keeping(["name", "id"])
        for part in write_scratch_partitions(match_names(staged, draft), label, labels)
    )
    dim_partitions = zip(NAME_DIMENSIONS, batched(partitions, 2))
    inserts = [
        partial(_add_members, draft, dim, last_ids[dim.table], *pair)
        for dim, pair in dim_partitions
    ]
    return {
        dim.table: ids
        for dim, ids in zip(NAME_DIMENSIONS, run_concurrently(draft.spark, inserts))
    }


def find_missing_days(staged: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build rows for the staged admission and discharge dates missing from the calendar, in a single scan."""
    dates = (
        staged.select(F.explode(F.array(*DATE_FIELDS)).alias("full_date"))
        .dropna()
        .distinct()
    )
    return dates.withColumns(calendar_fields("full_date")).join(
        calendar, "date_id", "anti"
    )


def merge_days(draft: Draft, staged: DataFrame) -> None:
    draft.append(CALENDAR, find_missing_days(staged, draft[CALENDAR]))
