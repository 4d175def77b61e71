"""Tests for report query plans, error handling and incremental refresh."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_query_plan,
    fetch_sql_rows,
    write_tables,
)
from wardstar.errors import NoDataError, UnknownReportError
from wardstar.plans.reports import jobs, sql
from wardstar.plans.reports.catalog import run_report
from wardstar.plans.warehouse.tables import open_warehouse
from wardstar.schema import CALENDAR, FACTS, HOSPITAL
from wardstar.sources.tables import TableFolder
from wardstar.streaming.jobs import stream_hospital_kpis
from wardstar.streaming.sql import HOSPITAL_FIGURES


def test_run_report_raises_on_missing_facts_or_unknown_name(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(NoDataError):
        run_report(TableFolder(spark, str(tmp_path)), "q2_meds")
    (tmp_path / f"{FACTS}.parquet").write_text(
        "made up for the test: not a Parquet file"
    )
    assert {
        row.status for row in jobs.report_by_name(spark, str(tmp_path)).collect()
    } == {"no_data"}
    with pytest.raises(UnknownReportError, match="q2_meds"):
        run_report(TableFolder(spark, awkward_dir), "weather")


def test_top_patients_prunes_columns_and_avoids_broadcast_and_global_sort(
    spark, awkward_dir, as_if_large
):
    plan = get_query_plan(jobs.top_patients(spark, awkward_dir))
    assert "ReadSchema: struct<patient_id:bigint,billing_amount:decimal(12,2)>" in plan
    assert (
        "TakeOrderedAndProject" in plan
        and "rangepartitioning" not in plan
        and "Broadcast" not in plan
    )


def test_scorecard_counts_distinct_people_across_hospitals_with_same_name(
    spark, tmp_path
):
    columns = ("hospital_id", "patient_id", "doctor_id", "billing_amount")
    facts = [(1, 5, None, Decimal(10)), (2, 5, 8, Decimal(15)), (3, 6, 9, Decimal(99))]
    tables = {
        HOSPITAL.table: [
            {"hospital_id": hospital_id, "hospital_name": "Kelwick Clinic"}
            for hospital_id in (0, 1, 2)
        ],
        FACTS: [dict(zip(columns, fact)) for fact in facts],
    }
    scorecard_df = jobs.hospital_scorecard(spark, write_tables(tmp_path, tables))
    assert_same_rows(
        scorecard_df, [("Kelwick Clinic", 2, 1, 1, Decimal(25), 12.5, 0.0, None, 1)]
    )


def test_dashboard_refresh_overwrites_previous_results(
    spark, awkward_dir, empty_dir, store
):
    jobs.dashboard_refresh(spark, awkward_dir, store.location)
    assert_matches_sql(
        jobs.dashboard_refresh(spark, empty_dir, store.location),
        empty_dir,
        sql.DASHBOARD_ENTRIES,
    )
    assert len(store.snapshot()) == 5


@pytest.mark.parametrize("change", ["appended", "rewritten"])
def test_summaries_refresh_without_rereading_processed_files(
    spark, awkward_dir, store, change
):
    facts_df, calendar_df = (
        TableFolder(spark, awkward_dir)[table] for table in (FACTS, CALENDAR)
    )
    # Many facts in the first load reference dates that are only added to the calendar by the second load.
    first_load = {
        FACTS: facts_df.filter("room_number < 0"),
        CALENDAR: calendar_df.filter("cal_day % 3 > 0"),
    }
    first_snapshot = open_warehouse(spark, awkward_dir, store.location).replace_tables(
        first_load
    )
    job_args = spark, store.location, store.location
    jobs.executive_report(*job_args)
    jobs.approx_patients_per_hospital(*job_args)
    stream_hospital_kpis(*job_args)

    for file in first_snapshot[FACTS].inputFiles():
        Path(urlparse(file).path).write_text(
            "damaged on purpose, so that reading it again would fail"
        )
    draft = store.draft()
    draft.append(CALENDAR, calendar_df.filter("cal_day % 3 = 0"))
    if change == "appended":
        draft.append(FACTS, facts_df.filter("(room_number < 0) IS NOT TRUE"))
    else:
        draft.replace(FACTS, facts_df)
    draft.publish()

    assert_matches_sql(
        jobs.executive_report(*job_args), awkward_dir, sql.EXECUTIVE_SUMMARY
    )
    assert_matches_sql(stream_hospital_kpis(*job_args), awkward_dir, HOSPITAL_FIGURES)
    estimates_df = jobs.approx_patients_per_hospital(*job_args).drop("grain")
    assert_same_rows(
        estimates_df, fetch_sql_rows(awkward_dir, sql.EXACT_PATIENTS_PER_HOSPITAL)
    )
