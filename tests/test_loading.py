"""Test loads and repairs: surrogate keys, quarantined rows, and atomicity on failure."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    create_df,
    get_query_plan,
    raw,
    fetch_sql_rows,
    make_staging_row,
    write_tables,
)
from wardstar.errors import RuleViolationError, ConfigurationError, IntegrityError
from wardstar.plans.cleaning import jobs as cleaning
from wardstar.plans.cleaning.staging import (
    REFUSED_ROWS,
    UNREADABLE_DATES,
    read_exported_csv,
)
from wardstar.plans.reports.rankings import top_patients
from wardstar.plans.warehouse import audit, jobs, load, maintenance, sql
from wardstar.plans.warehouse.backfill import Backfill
from wardstar.plans.warehouse.facts import find_candidate_matches, to_admissions
from wardstar.plans.warehouse.tables import open_warehouse
from wardstar.schema import (
    FACTS,
    ID_COLUMNS,
    NAME_DIMENSIONS,
    PATIENT,
    RAW,
    STAGING,
    WAREHOUSE_SCHEMAS,
)
from wardstar.sources.scratch import materialize
from wardstar.sources.store import Draft
from wardstar.sources.tables import TableFolder


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    if request.param == "awkward_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def assert_ids_continue_sequence(new_ids, data_dir, table):
    [(max_id,)] = fetch_sql_rows(
        data_dir, f"SELECT max({ID_COLUMNS[table]}) FROM {table}"
    )
    assert sorted(new_ids) == list(range(max_id + 1, max_id + 1 + len(new_ids)))


def test_appended_facts_match_accepted_rows(spark, data_dir, store):
    loaded_rows = jobs.star_load_append(spark, data_dir, store.location).collect()
    assert_same_rows(
        [row[1:] for row in loaded_rows],
        fetch_sql_rows(data_dir, sql.ACCEPTED_ADMISSIONS),
    )
    assert_ids_continue_sequence(
        [row.admission_id for row in loaded_rows], data_dir, FACTS
    )

    source_tables = TableFolder(spark, data_dir)
    snapshot = store.snapshot()
    assert snapshot[FACTS].count() == source_tables[FACTS].count() + len(loaded_rows)
    assert snapshot[REFUSED_ROWS].filter(
        "size(broken_rules) > 0"
    ).count() == source_tables[STAGING].count() - len(loaded_rows)


def test_fact_merge_inserts_only_new_admissions_and_is_idempotent(
    spark, data_dir, store
):
    inserted_rows = jobs.fact_merge_new_only(spark, data_dir, store.location).collect()
    assert_same_rows(
        [row[1:] for row in inserted_rows], fetch_sql_rows(data_dir, sql.NEW_ADMISSIONS)
    )
    assert_ids_continue_sequence(
        [row.admission_id for row in inserted_rows], data_dir, FACTS
    )
    assert jobs.fact_merge_new_only(spark, data_dir, store.location).isEmpty()


def test_patient_merge_is_idempotent_with_nulls_in_natural_key(spark, data_dir, store):
    merged_rows = jobs.dim_patient_merge(spark, data_dir, store.location).collect()
    without_new_ids = [
        (None if row.is_new else row.patient_id, *row[1:]) for row in merged_rows
    ]
    assert_same_rows(without_new_ids, fetch_sql_rows(data_dir, sql.MERGED_PATIENTS))
    assert_ids_continue_sequence(
        [row.patient_id for row in merged_rows if row.is_new], data_dir, PATIENT.table
    )
    assert_same_rows(
        jobs.dim_patient_merge(spark, data_dir, store.location),
        [(*row[:-1], False) for row in merged_rows],
    )


def test_name_dimension_merge_is_idempotent(spark, data_dir, store):
    merged_rows = jobs.name_dims_merge(spark, data_dir, store.location).collect()
    without_new_ids = [
        (*row[:2], None if row.is_new else row.member_id, row.is_new)
        for row in merged_rows
    ]
    assert_same_rows(
        without_new_ids, fetch_sql_rows(data_dir, sql.MERGED_NAME_DIMENSIONS)
    )
    for dim in NAME_DIMENSIONS:
        new_ids = [
            row.member_id
            for row in merged_rows
            if row.is_new and row.table_name == dim.table
        ]
        assert_ids_continue_sequence(new_ids, data_dir, dim.table)
    assert_same_rows(
        jobs.name_dims_merge(spark, data_dir, store.location),
        [(*row[:-1], False) for row in merged_rows],
    )


def test_initial_load_creates_all_tables_and_accounts_for_every_row(spark, store):
    rows = [
        raw(1),
        raw(2, patient_name="DR. VELMO BRASK"),
        raw(3, discharge_date="pending"),
        raw(4, patient_name=None),
    ]
    load.load_raw(create_df(spark, RAW, rows), store.location)
    snapshot = store.snapshot()
    assert {
        table: snapshot[table].schema for table in WAREHOUSE_SCHEMAS
    } == WAREHOUSE_SCHEMAS
    assert [row[:9] for row in snapshot[FACTS].collect()] == [
        (*[1] * 7, 20240301, 20240305)
    ]
    assert_same_rows(snapshot[STAGING].select("row_no"), [(1,), (4,)])
    assert_same_rows(read_exported_csv(snapshot), snapshot[STAGING].drop("row_no"))
    assert_same_rows(
        snapshot[UNREADABLE_DATES].select("row_no", "unreadable_dates.*"),
        [(3, "2024-03-01", "pending")],
    )
    violations_df = snapshot[REFUSED_ROWS].select("row_no", F.inline("broken_rules"))
    assert_same_rows(violations_df, [(4, "not_null", "patient_name")])


def test_cleaning_rerun_overwrites_previous_output(spark, store, tmp_path):
    first_dir = write_tables(
        tmp_path / "earlier", {RAW: [raw(1), raw(2, date_of_admission="soon")]}
    )
    second_dir = write_tables(tmp_path / "later", {RAW: [raw(3, age=77)]})
    cleaning.clean_admissions(spark, first_dir, store.location)
    assert store.snapshot()[UNREADABLE_DATES].count() == 1
    assert_same_rows(
        cleaning.clean_admissions(spark, second_dir, store.location).select("row_no"),
        [(3,)],
    )
    assert_same_rows(read_exported_csv(store.snapshot()).select("age"), [(77,)])
    assert store.snapshot()[UNREADABLE_DATES].isEmpty()


def test_only_unambiguous_dates_are_recovered(spark, store, tmp_path):
    cases = {
        ("31/01/2025", "2025-02-03 10:15"): ("2025-01-31", "2025-02-03", "recovered"),
        ("03/02/2025", "2025-02-05"): ("2025-02-03", "2025-02-05", "recovered"),
        ("2025-02-20", " 03/02/2025"): ("2025-02-20", "2025-03-02", "recovered"),
        ("Jan 5, 2025", None): ("2025-01-05", None, "recovered"),
        ("03/02/2025", "2025-03-05"): ("03/02/2025", "2025-03-05", "ambiguous"),
        (None, "03/02/2025"): (None, "03/02/2025", "ambiguous"),
        ("2025-02-30", "25/03/2025"): ("2025-02-30", "2025-03-25", "unreadable"),
        ("2025-01-05", ""): ("2025-01-05", "", "unreadable"),
    }
    rows = [
        raw(row_no, date_of_admission=admission, discharge_date=discharge)
        for row_no, (admission, discharge) in enumerate(cases)
    ]
    data_dir = write_tables(
        tmp_path, {RAW: [*rows, raw(100), raw(101, discharge_date=None)]}
    )
    recovery_df = cleaning.unreadable_date_recovery(spark, data_dir, store.location)
    assert_same_rows(
        recovery_df,
        [(row_no, *expected) for row_no, expected in enumerate(cases.values())],
    )
    assert_same_rows(
        cleaning.clean_admissions(spark, store.location).select("row_no"),
        [(0,), (1,), (2,), (3,)],
    )
    with pytest.raises(ConfigurationError):
        cleaning.unreadable_date_recovery(spark, data_dir, output_dir=data_dir)


def test_standalone_steps_quarantine_invalid_rows(spark, store, tmp_path):
    tables = {
        RAW: [raw(1), raw(2, discharge_date="soon")],
        STAGING: [make_staging_row(), make_staging_row(age=7, billing_amount=None)],
    }
    data_dir = write_tables(tmp_path, tables)
    cleaning.parse_admission_dates(spark, data_dir, store.location)
    cleaning.staging_constraint_check(spark, data_dir, store.location)
    unparseable_df, rejected_df = (
        store.snapshot()[name] for name in (UNREADABLE_DATES, REFUSED_ROWS)
    )
    assert_same_rows(
        unparseable_df.select("row_no", "unreadable_dates.*"),
        [(2, "2024-03-01", "soon")],
    )
    assert_same_rows(
        rejected_df.select("age", F.inline("broken_rules")),
        [(7, "not_null", "billing_amount")],
    )


def test_initial_load_matches_preview_and_rejects_rerun(spark, store, tmp_path):
    append_parquet_file(
        tmp_path, STAGING, [make_staging_row(), make_staging_row(age=7)]
    )
    expected_df = jobs.star_load_preview(spark, str(tmp_path)).select(
        "table_name", "new_rows"
    )
    assert_same_rows(
        jobs.star_first_load(spark, str(tmp_path), store.location)[
            "table_name", "row_count"
        ],
        expected_df,
    )
    with pytest.raises(ConfigurationError, match="holds a warehouse already"):
        jobs.star_first_load(spark, str(tmp_path), store.location)


def test_merge_pushes_staging_date_filter_down_to_fact_scan(spark, sample_dir):
    tables = TableFolder(spark, sample_dir)
    incoming_df = materialize(
        to_admissions(
            tables[FACTS].filter("admission_date_id BETWEEN 20220301 AND 20220331"),
            tables,
        )
    )
    candidates_df = find_candidate_matches(incoming_df, tables)
    assert re.search(
        r"PushedFilters: .*LessThan\(admission_date_id,20220[34]",
        get_query_plan(candidates_df),
    )
    assert candidates_df.count() == incoming_df.count() > 0


def test_compaction_partitions_facts_by_month_and_includes_later_loads(
    spark, awkward_dir, store
):
    compacted_df = jobs.fact_history_compaction(spark, awkward_dir, store.location)
    rows = compacted_df.collect()
    assert len(compacted_df.inputFiles()) == len({row.year_month for row in rows})
    assert re.search(
        r"PartitionFilters: .*year_month",
        get_query_plan(compacted_df.filter("year_month = '2024-03'")),
    )
    assert_same_rows(store.snapshot()[FACTS], TableFolder(spark, awkward_dir)[FACTS])

    rows += [
        (
            *load.load_staging(
                store, create_df(spark, STAGING, [make_staging_row()])
            ).facts.first(),
            "2024-03",
        )
    ]
    assert_same_rows(maintenance.facts_by_month(store.snapshot()), rows)
    recompacted_df = jobs.fact_history_compaction(spark, awkward_dir, store.location)
    assert_same_rows(recompacted_df, rows)
    assert len(recompacted_df.inputFiles()) == len(compacted_df.inputFiles())


def test_load_requires_location(spark):
    with pytest.raises(ConfigurationError):
        load.load_raw(create_df(spark, RAW, [raw(1)]), "")


def test_strict_load_reports_violations_and_publishes_nothing(spark, store):
    rows = [
        raw(1),
        raw(2, patient_name=None, gender="g" * 51),
        raw(3, discharge_date="pending"),
    ]
    with pytest.raises(RuleViolationError) as exc_info:
        load.load_raw(create_df(spark, RAW, rows), store.location, strict=True)
    assert exc_info.value.violations == {
        ("not_null", "patient_name"): 1,
        ("too_long", "gender"): 1,
        ("unreadable_date", "discharge_date"): 1,
    }
    assert not store.snapshot()


def test_failed_integrity_check_preserves_previous_snapshot(
    spark, awkward_dir, store, monkeypatch
):
    before = open_warehouse(spark, awkward_dir, store.location).snapshot()
    monkeypatch.setattr(load, "merge_days", lambda draft, df: None)
    with pytest.raises(IntegrityError, match="20300101 belongs to 0 rows of dim_date"):
        load.load_staging(
            store,
            create_df(
                spark,
                STAGING,
                [
                    make_staging_row(
                        doctor="Newly Seen", discharge_date=date(2030, 1, 1)
                    )
                ],
            ),
        )
    assert store.snapshot().stored == before.stored


def test_duplicate_id_is_detected_before_publishing(spark, empty_dir, store):
    draft = open_warehouse(spark, empty_dir, store.location).draft()
    draft.append(FACTS, create_df(spark, FACTS, [{"admission_id": 8}] * 2))
    with pytest.raises(IntegrityError, match="8 belongs to 2 rows of fact_admission"):
        audit.verify_new_fact_integrity(draft)


def test_backfill_interrupted_before_publishing_loads_each_batch_exactly_once(
    spark, awkward_dir, store, monkeypatch
):
    source_tables = TableFolder(spark, awkward_dir)
    interrupted_backfill = Backfill(
        open_warehouse(spark, awkward_dir, store.location), source_tables[RAW]
    )

    def assert_log_matches_tables():
        snapshot = store.snapshot()
        fact_count, rejected_count, unparseable_count = (
            snapshot[name].count() for name in (FACTS, REFUSED_ROWS, UNREADABLE_DATES)
        )
        logged_counts = (
            interrupted_backfill.log()
            .groupBy()
            .sum("facts_loaded", "refused", "bad_dates")
            .first()
        )
        assert logged_counts == (
            fact_count - source_tables[FACTS].count(),
            rejected_count,
            unparseable_count,
        )

    first_wave, second_wave, *_ = interrupted_backfill.plan(waves=3)
    interrupted_backfill.load(first_wave)
    with monkeypatch.context() as patch:
        patch.setattr(Draft, "publish", lambda draft: None)
        interrupted_backfill.load(second_wave)
    assert_log_matches_tables()

    assert_matches_sql(
        Backfill(store, source_tables[RAW]).run(), awkward_dir, sql.LOAD_LOG
    )
    assert_log_matches_tables()
    assert interrupted_backfill.plan(waves=3) == []


def test_duplicate_purge_preserves_other_facts_and_is_idempotent(
    spark, awkward_dir, store
):
    removed_df = jobs.repeated_facts_purge(spark, awkward_dir, store.location)
    remaining_df = TableFolder(spark, awkward_dir)[FACTS].join(
        removed_df, "admission_id", "anti"
    )
    assert not removed_df.isEmpty()
    assert_same_rows(store.snapshot()[FACTS], remaining_df)
    assert jobs.repeated_facts_purge(spark, awkward_dir, store.location).isEmpty()


def test_patient_repair_preserves_billing_totals_per_name(spark, awkward_dir, store):
    source_tables = TableFolder(spark, awkward_dir)
    removed_count = jobs.dim_patient_repair(spark, awkward_dir, store.location).count()
    repaired = store.snapshot()
    assert (
        repaired[PATIENT.table].count()
        == source_tables[PATIENT.table].count() - removed_count
        < source_tables[PATIENT.table].count()
    )
    assert repaired[FACTS].count() == source_tables[FACTS].count()
    assert_same_rows(
        top_patients(repaired, limit=100), top_patients(source_tables, limit=100)
    )
    assert jobs.dim_patient_repair(spark, awkward_dir, store.location).isEmpty()


def test_compaction_rewrites_only_fragmented_tables(spark, store):
    draft = store.draft()
    draft.append("wards", spark.range(1))
    for i in range(3):
        draft.append("beds", spark.range(i, i + 1))
    before = draft.publish()
    assert maintenance.compact(store, max_folders=2) == ["beds"]
    after = store.snapshot()
    assert (
        len(after["beds"].inputFiles()) == 1
        and after.stored["wards"] == before.stored["wards"]
    )
    assert_same_rows(after["beds"], before["beds"])


def test_status_reports_missing_and_corrupt_tables_as_empty(spark, tmp_path):
    (tmp_path / f"{FACTS}.parquet").write_text(
        "made up for the test: not a Parquet file"
    )
    assert_same_rows(
        jobs.warehouse_status(spark, str(tmp_path)),
        [(table, 0, None, False) for table in ID_COLUMNS],
    )
