"""Tests that streaming results match a single run after incremental input, restarts and micro-batch replays."""

from __future__ import annotations

import os
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables, make_calendar_row
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    make_csv_text,
    create_df,
    settings,
    fetch_sql_rows,
    make_staging_row,
    make_upload_row,
    write_tables,
)
from wardstar.plans.reports.headline import compute_kpis
from wardstar.plans.uploads.intake import Intake
from wardstar.plans.warehouse.load import load_staging
from wardstar.schema import (
    CALENDAR,
    DOCTOR,
    FACTS,
    FIELD_NAMES,
    PATIENT,
    RAW,
    STAGING,
    UPLOADS,
)
from wardstar.sources.store import Draft
from wardstar.sources.tables import TableFolder
from wardstar.streaming import jobs, sql
from wardstar.streaming.keyed_table import KeyedTable
from wardstar.streaming.records import ingest_landing_folder
from wardstar.streaming.running import SMALL_STATE_PARTITIONS

TABLES = generate_edge_case_tables()


@pytest.fixture
def in_waves(spark, store, tmp_path, monkeypatch):
    """Run a job on half of a table, then on the rest. Return the first run's rows and the final DataFrame.

    With `crash`, the second run fails between publishing and checkpointing, so a third run replays its micro-batch.
    """
    original_publish = Draft.publish

    def publish_then_fail(draft):
        original_publish(draft)
        raise RuntimeError("power cut")

    def run(job, table, crash=True):
        data_dir = write_tables(tmp_path, TABLES | {table: TABLES[table][1::2]})
        first_run_rows = job(spark, data_dir, store.location).collect()
        append_parquet_file(tmp_path, table, TABLES[table][::2])
        if crash:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="power cut"
            ):
                patch.setattr(Draft, "publish", publish_then_fail)
                job(spark, data_dir, store.location)
        return first_run_rows, job(spark, data_dir, store.location)

    return run


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (jobs.stream_monthly_admissions, RAW, sql.MONTHLY_ADMISSIONS),
        (jobs.stream_daily_quality, RAW, sql.DAILY_QUALITY),
        (jobs.stream_hospital_kpis, FACTS, sql.HOSPITAL_FIGURES),
    ],
    ids=["months", "days", "hospitals"],
)
def test_streaming_aggregates_count_rows_exactly_once(
    in_waves, tmp_path, job, table, statement
):
    _, result_df = in_waves(job, table)
    assert_matches_sql(result_df, tmp_path, statement)


def test_deduplicates_admissions_across_restarts(in_waves, tmp_path):
    _, result_df = in_waves(jobs.stream_clean_dedupe, RAW, crash=False)
    assert_matches_sql(result_df, tmp_path, sql.DISTINCT_ADMISSIONS)


def test_patient_upsert_is_idempotent_and_keeps_ids_stable(in_waves, tmp_path):
    first_run_rows, result_df = in_waves(jobs.stream_patient_upsert, RAW)
    patients = result_df.collect()
    without_new_ids = [
        (*row[:-1], None if row.is_new else row.patient_id) for row in patients
    ]
    assert_same_rows(without_new_ids, fetch_sql_rows(tmp_path, sql.PATIENT_REGISTER))

    new_ids = [row.patient_id for row in patients if row.is_new]
    assert len(set(new_ids)) == len(new_ids)
    assert min(new_ids) > max(row["patient_id"] for row in TABLES[PATIENT.table])
    assert {(*row[:4], row.patient_id) for row in first_run_rows} < {
        (*row[:4], row.patient_id) for row in patients
    }


def test_uploads_load_exactly_once_regardless_of_arrival_order(
    spark, in_waves, store, tmp_path
):
    _, rankings_df = in_waves(jobs.upload_top_hospitals, UPLOADS)
    result_df = jobs.upload_to_report(spark, str(tmp_path), store.location)
    assert_matches_sql(result_df, tmp_path, sql.UPLOAD_REPORTS)
    assert store.snapshot()[FACTS].count() == len(TABLES[FACTS]) + sum(
        row.rows_loaded for row in result_df.collect()
    )
    assert_matches_sql(rankings_df, tmp_path, sql.TOP_HOSPITALS_AFTER_EACH_UPLOAD)


@pytest.mark.parametrize(
    "waves",
    [[[1, 2, 3]], [[1], [2], [3]], [[3], [1, 2]]],
    ids=["at once", "in order", "late"],
)
def test_orphaned_fact_is_counted_once_upload_adds_missing_calendar_date(
    spark, store, tmp_path, waves
):
    orphaned_fact = {
        "admission_id": 1,
        "admission_date_id": 20240301,
        "discharge_date_id": 20240305,
    }
    tables = {
        FACTS: [orphaned_fact | {"billing_amount": Decimal(500)}],
        CALENDAR: [make_calendar_row(date(2024, 3, 1))],
    }
    data_dir = write_tables(tmp_path, tables)
    records = {
        1: make_staging_row(discharge_date=date(2024, 3, 2)),
        2: make_staging_row(hospital="Ost"),
        3: make_staging_row(),
    }
    for upload_ids in waves:
        append_parquet_file(
            tmp_path,
            UPLOADS,
            [
                make_upload_row(upload_id, make_csv_text([records[upload_id]]))
                for upload_id in upload_ids
            ],
        )
        reports = (
            jobs.upload_to_report(spark, data_dir, store.location)
            .orderBy("upload_id")
            .collect()
        )
        assert reports[-1][3:] == compute_kpis(store.snapshot()).first()
        rankings_df = jobs.upload_top_hospitals(spark, data_dir, store.location)
        assert_matches_sql(rankings_df, tmp_path, sql.TOP_HOSPITALS_AFTER_EACH_UPLOAD)
    assert [(row.total_records, row.total_billing) for row in reports] == [
        (1, 100),
        (3, 700),
        (4, 800),
    ]


def test_failed_uploads_are_only_logged_and_reports_include_batch_loads(
    spark, store, tmp_path
):
    upload_rows = [
        make_upload_row(1, make_csv_text([make_staging_row()])),
        make_upload_row(
            2,
            make_csv_text(
                [
                    make_staging_row(doctor="Never Loaded"),
                    make_staging_row(discharge_date="pending"),
                ]
            ),
        ),
        make_upload_row(3, make_csv_text([make_staging_row()], FIELD_NAMES[1:])),
        make_upload_row(0, make_csv_text([make_staging_row()]), file_name="ward.xlsx"),
    ]
    data_dir = write_tables(tmp_path, {UPLOADS: upload_rows})
    jobs.upload_to_report(spark, data_dir, store.location)
    snapshot = store.snapshot()
    assert_same_rows(
        snapshot[Intake.log].select("upload_id", "status", "reason"),
        [
            (0, "wrong_type", "not a .csv file in UTF-8"),
            (1, "loaded", None),
            (2, "failed", "record 2: unreadable_date"),
            (3, "missing_columns", "Name"),
        ],
    )
    assert_same_rows(snapshot[Intake.faults].select("upload_id", "record_no"), [(2, 2)])
    assert_same_rows(snapshot[DOCTOR.table], [(1, "Tuvin Sold")])
    assert snapshot[FACTS].count() == snapshot[STAGING].count() == 1

    load_staging(
        store, create_df(spark, STAGING, [make_staging_row(test_results="Abnormal")])
    )
    append_parquet_file(
        tmp_path,
        UPLOADS,
        [
            make_upload_row(
                4, make_csv_text([make_staging_row()]), received_at=datetime(2026, 1, 1)
            )
        ],
    )
    latest_report = (
        jobs.upload_to_report(spark, data_dir, store.location)
        .filter("upload_id = 4")
        .first()
    )
    assert (
        latest_report.total_records == 3
        and latest_report[3:] == compute_kpis(store.snapshot()).first()
    )


def test_state_partitions_match_key_cardinality_and_session_conf_is_restored(
    spark, awkward_dir, tmp_path
):
    with settings(spark, {"spark.sql.shuffle.partitions": 20}):
        original_conf = spark.conf.getAll
        jobs.stream_monthly_admissions(spark, awkward_dir, str(tmp_path / "small"))
        jobs.stream_clean_dedupe(spark, awkward_dir, str(tmp_path / "large"))
        assert spark.conf.getAll == original_conf
    assert len(list(tmp_path.glob("small/**/1.delta"))) == SMALL_STATE_PARTITIONS
    assert len(list(tmp_path.glob("large/**/1.changelog"))) == 20


def test_upsert_writes_only_changed_keys_until_compaction(spark, store, tmp_path):
    table = KeyedTable(store, "rooms", ["room_number"], max_layers=2)
    stored_row_counts = []
    for rooms in ([1, 2, None], [None], [1]):
        append_parquet_file(
            tmp_path, STAGING, [make_staging_row(room_number=room) for room in rooms]
        )
        result_df = table.follow(
            TableFolder(spark, str(tmp_path))
            .stream(STAGING)
            .groupBy("room_number")
            .count()
        )
        stored_row_counts.append(store.snapshot()["rooms"].count())
    assert stored_row_counts == [3, 4, 3]
    assert_same_rows(result_df, [(1, 2), (2, 1), (None, 2)])


def test_landing_folder_ingests_each_csv_once_regardless_of_file_age(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def ingest(name, rows, columns=FIELD_NAMES, times=None, **dialect):
        (landing_dir / name).write_bytes(
            make_csv_text(rows, columns, **dialect).encode()
        )
        os.utime(landing_dir / name, times)
        return ingest_landing_folder(
            spark, str(landing_dir), str(tmp_path / "raw")
        ).select("hospital", "test_results")

    first = (' a,"b"\r\nc ', "Normal")
    second = ("Kelwick Clinic", "Abnormal")
    assert_same_rows(
        ingest("first.csv", [make_staging_row(hospital=first[0])], lineterminator="\n"),
        [first],
    )
    assert_same_rows(ingest("draft.txt", [make_staging_row()]), [first])
    assert_same_rows(
        ingest(
            "old.csv", [make_staging_row(test_results="Abnormal")], times=(9e8, 9e8)
        ),
        [first, second],
    )
    with pytest.raises(StreamingQueryException):
        ingest("reordered.csv", [make_staging_row()], FIELD_NAMES[::-1])
    assert_same_rows(
        ingest("reordered.csv", [make_staging_row(test_results="Abnormal")]),
        [first, second, second],
    )
