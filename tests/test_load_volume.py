"""Test the shuffle volume and intermediate writes of a load. All admissions are synthetic."""

from __future__ import annotations

import re
from datetime import date
from decimal import Decimal
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_csv_text,
    create_df,
    get_query_plan,
    raw,
    settings,
    make_staging_row,
    write_tables,
)
from wardstar.operators.copies import split_duplicate_candidates
from wardstar.plans.cleaning.steps import drop_repeats
from wardstar.plans.reports.hospitals import aggregate_by_hospital_month
from wardstar.plans.warehouse import load
from wardstar.plans.warehouse.dimensions import ids_by_key
from wardstar.plans.warehouse.facts import to_facts
from wardstar.schema import (
    CALENDAR,
    DIMENSIONS,
    DOCTOR,
    FACTS,
    HOSPITAL,
    PATIENT,
    RAW,
    STAGING,
)
from wardstar.sources.csv_files import read_csv_files
from wardstar.sources.tables import TableFolder

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def find_shuffles_with_column(column, df):
    """Return the column set of each shuffle in the query plan that includes `column`."""
    shuffles = (
        set(re.findall(r"(\w+)#", line))
        for line in re.findall(r"\) Exchange\n(.*)", get_query_plan(df))
    )
    return [columns for columns in shuffles if column in columns]


def test_unique_rows_are_not_shuffled(spark):
    df = spark.range(5_000).select("id", (F.col("id") % 4_900).alias("value"))
    unique_df, candidates_df = split_duplicate_candidates(df, ["value"])
    assert not find_shuffles_with_column("value", unique_df)
    assert_same_rows(unique_df.union(candidates_df), df)
    assert unique_df.filter("value < 100").isEmpty()
    assert candidates_df.count() < 210


@pytest.mark.parametrize("limit", ["10m", "48", "-1"])
def test_deduplication_is_exact_at_any_broadcast_threshold(spark, limit):
    rows = [raw(row_no, room_number=row_no % 60) for row_no in range(100)]
    amounts = [0.0, -0.0, None, float("nan")]
    rows += [
        raw(row_no, age=None, billing_amount=amount)
        for row_no, amount in enumerate(amounts, 100)
    ]
    expected = [(row_no, 2 if row_no < 40 else 1) for row_no in range(60)] + [
        (100, 2),
        (102, 2),
    ]
    with settings(spark, {BROADCAST_THRESHOLD_KEY: limit}):
        assert_same_rows(
            drop_repeats(create_df(spark, RAW, rows)).select("row_no", "copies"),
            expected,
        )


def test_new_facts_are_shuffled_once_without_natural_keys(spark, as_if_large, tmp_path):
    rows_by_table = {
        STAGING: [
            make_staging_row(room_number=1),
            make_staging_row(room_number=2, age=None),
            make_staging_row(room_number=3, age=9, doctor=None),
        ],
        PATIENT.table: [
            make_staging_row(patient_id=7),
            make_staging_row(patient_id=8, age=None),
        ],
        DOCTOR.table: [{"doctor_id": 5, "doctor_name": make_staging_row()["doctor"]}],
    }
    tables = TableFolder(spark, write_tables(tmp_path, rows_by_table))
    id_lookups = {dim.table: ids_by_key(dim, tables[dim.table]) for dim in DIMENSIONS}
    id_lookups |= {
        dim.table: F.broadcast(id_lookups[dim.table])
        for dim in DIMENSIONS
        if not dim.grows
    }
    facts_df = to_facts(
        tables[STAGING].withColumn("admission_id", F.col("room_number").cast("long")),
        id_lookups,
    )

    (shuffled_columns,) = find_shuffles_with_column("billing_amount", facts_df)
    assert not shuffled_columns & {*PATIENT.fields, *DOCTOR.fields}
    assert_same_rows(
        facts_df.select("admission_id", "patient_id", "doctor_id"),
        [(1, 7, 5), (2, 8, 5), (3, None, None)],
    )


def test_hospital_month_aggregation_counts_distinct_names_without_shuffling_them_with_facts(
    spark, as_if_large, tmp_path
):
    def make_dimension_rows(dimension, *names):
        return [
            {dimension.id_column: member_id, dimension.name_column: name}
            for member_id, name in enumerate(names, 1)
        ]

    def make_fact(hospital_id, patient_id, doctor_id):
        foreign_keys = {
            "hospital_id": hospital_id,
            "patient_id": patient_id,
            "doctor_id": doctor_id,
        }
        return foreign_keys | {
            "admission_date_id": 20240301,
            "billing_amount": Decimal(10),
        }

    rows_by_table = {
        FACTS: [
            make_fact(1, 1, 1),
            make_fact(2, 2, 2),
            make_fact(1, 3, None),
            make_fact(1, 4, 9),
            make_fact(3, 9, 1),
            make_fact(None, None, 1),
        ],
        HOSPITAL.table: make_dimension_rows(
            HOSPITAL, "Kelwick Clinic", "Kelwick Clinic", None
        ),
        PATIENT.table: make_dimension_rows(
            PATIENT, "Orla Brask", "Orla Brask", "ORLA BRASK", None
        ),
        DOCTOR.table: make_dimension_rows(DOCTOR, "Tuvin Sold", "Tuvin Sold"),
        CALENDAR: [{"date_id": 20240301, "full_date": date(2024, 3, 1)}],
    }
    monthly_df = aggregate_by_hospital_month(
        TableFolder(spark, write_tables(tmp_path, rows_by_table))
    )

    assert not set().union(*find_shuffles_with_column("year_month", monthly_df)) & {
        "hospital_name",
        "patient_name",
        "doctor_name",
    }
    expected = [
        ("Kelwick Clinic", "2024-03", 4, 2, 1, Decimal(40)),
        (None, "2024-03", 2, 0, 1, Decimal(20)),
    ]
    assert_same_rows(monthly_df, expected)


def test_partitioned_write_allows_one_concurrent_writer_per_partition(
    spark, store, monkeypatch
):
    monkeypatch.setattr(
        "wardstar.sources.store.write_parts",
        lambda *_: int(spark.conf.get(MAX_CONCURRENT_WRITERS_KEY)),
    )
    with settings(spark, {MAX_CONCURRENT_WRITERS_KEY: 0}):
        assert (
            store.draft().split(
                "numbers", spark.range(9), F.col("id") % 3, ("0", "1", "2")
            )
            > 3
        )
        assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "0"


def test_csv_scratch_copy_is_much_smaller_than_source(spark, tmp_path):
    rng = Random(0)
    csv_text = make_csv_text(
        make_staging_row(room_number=room, billing_amount=rng.random())
        for room in range(20_000)
    )
    (tmp_path / "ward.csv").write_text(csv_text)
    scratch_files = read_csv_files(spark, str(tmp_path)).inputFiles()
    assert (
        sum(Path(urlparse(file).path).stat().st_size for file in scratch_files)
        < len(csv_text) / 6
    )


def test_parsed_csv_is_materialized_before_cleaning(
    spark, store, tmp_path, monkeypatch
):
    (tmp_path / "ward.csv").write_text(
        make_csv_text(
            [make_staging_row(), make_staging_row(), make_staging_row(age=41)]
        )
    )
    monkeypatch.setattr(
        load,
        "load_raw",
        lambda df, *_: (get_query_plan(df), df.select("age").collect()),
    )
    plan, ages = load.load_csv_files(spark, str(tmp_path / "ward.csv"), store.location)
    assert "split(" not in plan
    assert_same_rows(ages, [(40,), (40,), (41,)])
