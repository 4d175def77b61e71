"""Tests for uploads with regional date formats and extra columns. All records, valid or malformed, are synthetic."""

from __future__ import annotations

import csv
from datetime import date
from itertools import product

import pytest

from tests.support import (
    assert_same_rows,
    make_csv_text,
    fetch_sql_rows,
    make_staging_row,
    make_upload_row,
    write_tables,
)
from wardstar.plans.cleaning.staging import read_exported_csv
from wardstar.plans.uploads import jobs as uploads
from wardstar.plans.warehouse import jobs as warehouse
from wardstar.plans.warehouse.sql import ACCEPTED_ADMISSIONS
from wardstar.schema import (
    DOCTOR,
    FIELD_NAMES,
    HEADERS,
    REGIONAL_UPLOADS,
    STAGING,
    UPLOADS,
)

THIRD = date(2024, 2, 3)
FIFTH = date(2024, 2, 5)
LATE = date(2024, 2, 25)


def make_csv_with_dates(*date_pairs, **overrides):
    return make_csv_text(
        make_staging_row(date_of_admission=start, discharge_date=end, **overrides)
        for start, end in date_pairs
    )


def test_infers_date_formats_per_upload(spark, tmp_path):
    day_first = ["d/M/yyyy"] * 2
    month_first = ["M/d/yyyy"] * 2
    compact = ["yyyyMMdd"] * 2
    files = [
        {
            ("03/02/2024", "05/02/2024"): (THIRD, FIFTH, *day_first, "ok"),
            ("25/02/2024", ""): (LATE, None, *day_first, "missing"),
        },
        {
            ("02/03/2024", "02/05/2024"): (THIRD, FIFTH, *month_first, "ok"),
            ("2/3/2024", "2/25/2024"): (THIRD, LATE, *month_first, "ok"),
        },
        {("03/02/2024", "05/02/2024"): (THIRD, FIFTH, *day_first, "ambiguous")},
        {("02/03/24", None): (THIRD, None, "M/d/yy", None, "ambiguous")},
        {
            ("02/02/2024", "02/02/2024"): (
                date(2024, 2, 2),
                date(2024, 2, 2),
                *month_first,
                "ok",
            )
        },
        {
            ("2.25.2024", "SEPT 5, 99"): (
                LATE,
                date(1999, 9, 5),
                "M.d.yyyy",
                "MMM d, yy",
                "ok",
            )
        },
        {
            ("2024-02-03 10:15:00", "5 february 2024"): (
                THIRD,
                FIFTH,
                "yyyy-M-d",
                "d MMM yyyy",
                "ok",
            )
        },
        {
            ("25/02/2024", "20240205"): (LATE, FIFTH, *compact, "stray_format"),
            ("20240203", "20240205"): (THIRD, FIFTH, *compact, "ok"),
            ("20240203", "20240205 25:10"): (THIRD, None, *compact, "unreadable"),
            ("20240203", "20240230"): (THIRD, None, *compact, "unreadable"),
            ("3/2/2024", "pending"): (None, None, *compact, "unreadable"),
        },
    ]
    upload_rows = [
        make_upload_row(upload_id, make_csv_with_dates(*records))
        for upload_id, records in enumerate(files)
    ]
    assert_same_rows(
        uploads.upload_date_format_inference(
            spark, write_tables(tmp_path, {UPLOADS: upload_rows * 2})
        ),
        [
            (upload_id, record_no, *row)
            for upload_id, records in enumerate(files)
            for record_no, row in enumerate(records.values(), 1)
        ],
    )


def test_regional_date_formats_load_same_facts_as_iso(
    spark, store, tmp_path, as_if_large
):
    stays = [(THIRD, FIFTH), (FIFTH, LATE), (LATE, None)]
    numeric_formats = [
        sep.join(order)
        for order in (("%d", "%m", "%Y"), ("%m", "%d", "%Y"))
        for sep in "/.-"
    ]
    year_last = [*numeric_formats, "%d %b %Y", "%d-%B-%Y", "%b %d, %Y", "%-d.%-m.%Y"]
    date_formats = [
        *year_last,
        *(fmt.replace("Y", "y") for fmt in year_last),
        "%Y/%m/%d",
        "%Y-%m-%d",
    ]
    formats = [
        "".join(parts) for parts in product(date_formats, ("", " 23:59", "T07:05:09"))
    ]
    csv_texts = [
        make_csv_with_dates(
            *([day and day.strftime(fmt) for day in stay] for stay in stays * 2)
        )
        for fmt in formats
    ]
    iso_rows = [
        make_staging_row(date_of_admission=start, discharge_date=end)
        for start, end in stays
    ] * len(formats)
    upload_rows = [
        make_upload_row(upload_id, text) for upload_id, text in enumerate(csv_texts)
    ]
    data_dir = write_tables(
        tmp_path,
        {REGIONAL_UPLOADS: upload_rows + upload_rows[:5], STAGING: iso_rows},
        files=2,
    )

    loaded = warehouse.regional_uploads_load(spark, data_dir, store.location).collect()
    assert_same_rows(
        [row[1:] for row in loaded], fetch_sql_rows(data_dir, ACCEPTED_ADMISSIONS)
    )
    assert sorted(row.admission_id for row in loaded) == list(
        range(1, len(iso_rows) + 1)
    )
    assert warehouse.regional_uploads_load(spark, data_dir, store.location).isEmpty()


def test_upload_log_records_failure_reasons_and_ambiguous_dates(spark, store, tmp_path):
    valid_dates = ("25/02/2024", "26/02/2024")
    outcomes = {
        make_csv_with_dates(("03/02/2024", "05/02/2024"), ("3/2/2024", "5/2/2024")): (
            "loaded",
            None,
            2,
            2,
        ),
        make_csv_with_dates(
            ("2024-02-25", None), valid_dates, valid_dates, doctor="A"
        ): ("failed", "record 1: stray_date", 0, 0),
        make_csv_with_dates(valid_dates, ("31/02/2024", None), doctor="B"): (
            "failed",
            "record 2: unreadable_date",
            0,
            0,
        ),
        make_csv_with_dates(valid_dates, doctor="C", patient_name=None): (
            "failed",
            "record 1: not_null",
            0,
            0,
        ),
        make_csv_with_dates(valid_dates, doctor="D", age="forty"): (
            "failed",
            "record 1: malformed",
            0,
            0,
        ),
        make_csv_with_dates(): ("loaded", None, 0, 0),
        make_csv_text([make_staging_row()], FIELD_NAMES[1:]): (
            "missing_columns",
            "Name",
            0,
            0,
        ),
    }
    data_dir = write_tables(
        tmp_path,
        {REGIONAL_UPLOADS: [make_upload_row(*file) for file in enumerate(outcomes)]},
    )
    assert warehouse.regional_uploads_load(spark, data_dir, store.location).count() == 2
    snapshot = store.snapshot()
    log_df = snapshot[warehouse.REGIONAL_INGESTION.log].drop("file_name", "received_at")
    assert_same_rows(
        log_df,
        [(upload_id, *outcome) for upload_id, outcome in enumerate(outcomes.values())],
    )
    assert_same_rows(snapshot[DOCTOR.table], [(1, "Tuvin Sold")])


def make_csv_with_extra_columns(extra_header, *extra_records):
    header, record = make_csv_text([make_staging_row(patient_name=None)]).splitlines()
    return "\n".join(
        [
            f"{header},{extra_header}",
            *(f"{record},{values}" for values in extra_records),
        ]
    )


@pytest.mark.usefixtures("as_if_large")
def test_preserves_extra_columns_in_staging_and_csv_export(spark, store, tmp_path):
    csv_texts = [
        make_csv_with_extra_columns("Ward,WARD,name", "7, x ,NA", "7, x ,", "8"),
        make_csv_with_extra_columns(
            'a,a,a.1,,Name,"Cost, net",a', '1,2,3,4,5,"6,\n0",7'
        ),
        make_csv_with_extra_columns("name,Ward,WARD", "n,9,X"),
        make_csv_text([make_staging_row(patient_name=None)]),
        make_csv_with_extra_columns("Ward", "7", "8,surplus"),
    ]
    extras_by_record = {
        (0, 1): {"Ward": "7", "WARD": " x ", "name": None},
        (0, 3): {"Ward": "8", "WARD": None, "name": None},
        (1, 1): {
            "a": "1",
            "a.2": "2",
            "a.1": "3",
            "Unnamed: 18": "4",
            "Name.1": "5",
            "Cost, net": "6,\n0",
            "a.3": "7",
        },
        (2, 1): {"Ward": "9", "WARD": "X", "name": "n"},
        (3, 1): {},
    }
    fields = make_staging_row(patient_name=None)
    data_dir = write_tables(
        tmp_path,
        {
            REGIONAL_UPLOADS: [make_upload_row(*file) for file in enumerate(csv_texts)]
            * 2
        },
    )
    assert_same_rows(
        uploads.stage_with_extra_columns(spark, data_dir, store.location),
        [
            (*key, *extra, *fields.values())
            for key, extras in extras_by_record.items()
            for extra in extras.items() or [(None, None)]
        ],
    )

    exported = []
    for path in tmp_path.rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            exported += [sorted(record.items()) for record in csv.DictReader(file)]
    records = [
        dict(zip(HEADERS.values(), fields.values())) | extras
        for extras in extras_by_record.values()
    ]
    expected = [
        sorted((name, str(value or "")) for name, value in record.items())
        for record in records
    ]
    assert sorted(exported) == sorted(expected)
    assert_same_rows(
        read_exported_csv(store.snapshot()), [fields.values()] * len(extras_by_record)
    )

    assert (
        uploads.stage_with_extra_columns(spark, data_dir, store.location).count() == 17
    )
    assert_same_rows(
        store.snapshot()["staging_log"]["upload_id", "reason"].dropna(),
        [(4, "record 2: malformed")],
    )
