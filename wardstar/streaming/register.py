"""Maintain a patient register from streaming admission records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from wardstar.functions.dates import arrival_sort_key
from wardstar.operators.frames import union_all
from wardstar.operators.joins import prefilter_by_keys
from wardstar.operators.ordering import number_stored_rows
from wardstar.plans.cleaning.steps import standardise_people
from wardstar.schema import ID, PATIENT_KEY, RAW_TYPES, struct_of
from wardstar.sources.scratch import write_scratch, write_scratch_partitions
from wardstar.sources.store import Draft, TableStore
from wardstar.streaming.keyed_table import KeyedTable

REGISTER = "patient_register"
REGISTER_SCHEMA = struct_of(
    **{name: RAW_TYPES[name] for name in PATIENT_KEY},
    records=ID,
    last_batch_id=ID,
    is_new=BooleanType(),
    patient_id=ID,
)
LAST_ID_KEY = f"last_id.{REGISTER}"


def _assign_patient_ids(
    dimension: DataFrame, draft: Draft, changed: DataFrame
) -> DataFrame:
    """Assign each changed key its register ID, falling back to its dimension ID, then the next sequential ID."""
    changed = write_scratch(changed).read(draft.spark)
    keys_df = changed.select(*PATIENT_KEY)
    source_dfs = [
        changed,
        prefilter_by_keys(dimension, keys_df).withColumnRenamed(
            "patient_id", "dimension_id"
        ),
    ]
    registered_df = draft[REGISTER].select(*PATIENT_KEY, "patient_id")
    merged_df = (
        union_all([*source_dfs, prefilter_by_keys(registered_df, keys_df)])
        .groupBy(*PATIENT_KEY)
        .agg(
            F.max("records").alias("records"),
            F.max("last_batch_id").alias("last_batch_id"),
            (F.count("dimension_id") == 0).alias("is_new"),
            F.coalesce(F.min("patient_id"), F.min("dimension_id")).alias("patient_id"),
        )
        .filter(F.isnotnull("records"))
    )
    matched, unmatched = write_scratch_partitions(
        merged_df, F.isnull("patient_id"), ("false", "true")
    )
    last_id = max(
        draft.notes.get(LAST_ID_KEY, 0),
        dimension.agg(F.max("patient_id")).first()[0] or 0,
    )
    draft.notes[LAST_ID_KEY] = last_id + unmatched.read(draft.spark).count()
    numbered_df = number_stored_rows(draft.spark, unmatched, "new_id", last_id)
    return matched.read(draft.spark).unionByName(
        numbered_df.withColumn("patient_id", F.col("new_id")).drop("new_id")
    )


def track_patients(
    raw_df: DataFrame, dimension: DataFrame, store: TableStore
) -> DataFrame:
    """Maintain one row per cleaned patient key with its running record count, latest batch ID and stable patient ID."""
    patient_stats_df = (
        standardise_people(raw_df.dropna(subset="patient_name"), ["patient_name"])
        .groupBy(*PATIENT_KEY)
        .agg(
            F.count("*").alias("records"),
            F.max_by("batch_id", arrival_sort_key()).alias("last_batch_id"),
        )
    )
    return KeyedTable(store, REGISTER, PATIENT_KEY).follow(
        patient_stats_df, partial(_assign_patient_ids, dimension), REGISTER_SCHEMA
    )
