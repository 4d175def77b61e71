"""Tests for reading and writing CSV files. All records, valid or malformed, are synthetic."""

from __future__ import annotations

import csv
import math
from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    make_csv_text,
    create_df,
    settings,
    make_staging_row,
    make_upload_row,
    write_tables,
)
from wardstar.errors import (
    RuleViolationError,
    EncodingError,
    MissingColumnsError,
    NoDataError,
    UnreadableFileError,
)
from wardstar.plans.cleaning import jobs as cleaning
from wardstar.plans.cleaning.staging import REFUSED_ROWS
from wardstar.plans.uploads import jobs as uploads
from wardstar.plans.uploads.headers import ACCEPTED, with_header_status
from wardstar.plans.uploads.records import (
    MALFORMED_RECORDS,
    parse_uploads,
    split_uploads,
)
from wardstar.plans.warehouse.load import load_csv_files
from wardstar.schema import EXTRA_COLUMNS, FIELD_NAMES, HEADERS, STAGING, UPLOADS
from wardstar.sources.csv_files import read_csv_files
from wardstar.sources.csv_records import split_into_records


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    files = {
        "plain.csv": make_csv_text([make_staging_row(age=1)] * 40),
        "reversed.csv": make_csv_text(
            [make_staging_row(age=2, hospital=' Kelwick,\n"Old" ')],
            FIELD_NAMES[::-1],
            lineterminator="\n",
        ),
        "wider.csv": make_csv_text(
            [make_staging_row(age=3, hospital="N/A", Ward="7")], ["Ward", *FIELD_NAMES]
        ),
        "marked.csv": "\N{ZERO WIDTH NO-BREAK SPACE}"
        + make_csv_text([make_staging_row(age=4)], quoting=csv.QUOTE_ALL),
        "notes.txt": "not an export",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    assert_same_rows(
        read_csv_files(spark, str(tmp_path)).select(
            "age", "hospital", EXTRA_COLUMNS, "malformed"
        ),
        [
            *[(1, "Kelwick Clinic", None, False)] * 40,
            (2, ' Kelwick,\n"Old" ', None, False),
            (3, None, {"Ward": "7"}, False),
            (4, "Kelwick Clinic", None, False),
        ],
    )


def test_malformed_records_keep_raw_text_and_short_records_are_null_padded(
    spark, tmp_path
):
    header, invalid_age_line, valid_line = make_csv_text(
        [make_staging_row(age="forty"), make_staging_row()]
    ).splitlines()
    (tmp_path / "ward.csv").write_text(
        "\n".join(
            [header, invalid_age_line, f"{valid_line},surplus", "", "Ana Sold,41"]
        )
    )
    assert_same_rows(
        read_csv_files(spark, str(tmp_path / "ward.csv")).select(
            "malformed_text", "patient_name", "age", "doctor"
        ),
        [
            (invalid_age_line, None, None, None),
            (f"{valid_line},surplus", None, None, None),
            (None, "Ana Sold", 41, None),
        ],
    )


def test_missing_columns_error_includes_file_name(spark, tmp_path):
    with pytest.raises(NoDataError):
        read_csv_files(spark, str(tmp_path))
    (tmp_path / "sound.csv").write_text(make_csv_text([make_staging_row()]))
    (tmp_path / "narrow.csv").write_text(
        make_csv_text([make_staging_row()], FIELD_NAMES[2:])
    )
    with pytest.raises(MissingColumnsError, match="narrow.csv") as exc_info:
        read_csv_files(spark, str(tmp_path))
    assert exc_info.value.columns == ["Name", "Age"]


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 701], ids=["whole files", "small blocks"]
)
def test_file_records_match_upload_records_regardless_of_split_size(
    spark, tmp_path, block_bytes
):
    rng = Random(8)
    fragments = ["a" * 20, "é", ",", ",", '"', '""', "\n", "\n", "\r\n"]
    bodies = ["".join(rng.choices(fragments, k=1_500)) for _ in range(3)] + [
        'x,1,"' + "long\n" * 500 + '"\nAna,41'
    ]
    upload_rows = generate_edge_case_tables()[UPLOADS] + [
        make_upload_row(900 + n, make_csv_text([]) + body)
        for n, body in enumerate(bodies)
    ]
    accepted_df = with_header_status(create_df(spark, UPLOADS, upload_rows)).filter(
        F.col("status") == ACCEPTED
    )
    for row in accepted_df.collect():
        (tmp_path / f"{row.upload_id}.csv").write_bytes(row.csv_text.encode())
    # A file's trailing newline is excluded from its last line, even inside an unclosed quote.
    compare_cols = (
        "record_no",
        "malformed",
        *FIELD_NAMES,
        F.map_entries(EXTRA_COLUMNS),
        F.rtrim("malformed_text", F.lit("\n")),
    )
    split_conf = {
        "spark.sql.files.maxPartitionBytes": block_bytes,
        "spark.sql.files.openCostInBytes": 0,
    }
    with settings(
        spark, split_conf | {"spark.sql.execution.arrow.maxRecordsPerBatch": 17}
    ):
        upload_id_col = F.regexp_extract("source_file", r"(\d+)\.csv", 1).cast("long")
        records_df = read_csv_files(spark, str(tmp_path))
    assert_same_rows(
        records_df.select(upload_id_col, *compare_cols),
        parse_uploads(accepted_df).select("upload_id", *compare_cols),
    )


def test_malformed_records_are_quarantined_and_fail_strict_load(spark, store, tmp_path):
    csv_path = tmp_path / "ward.csv"
    csv_path.write_text(
        make_csv_text([make_staging_row(), make_staging_row(age="forty")])
        + 'Cut Off,41,"Fem'
    )
    with pytest.raises(RuleViolationError) as exc_info:
        load_csv_files(spark, str(csv_path), store.location, strict=True)
    assert exc_info.value.violations == {("malformed", "record"): 2}
    assert load_csv_files(spark, str(csv_path), store.location).facts.count() == 1
    assert_same_rows(
        store.snapshot()[REFUSED_ROWS].select(F.inline("broken_rules")),
        [("malformed", "record")] * 2,
    )


def test_load_preserves_extra_columns_separately_by_name(spark, store, tmp_path):
    for name in ("Ward", "Bed"):
        (tmp_path / f"{name}.csv").write_text(
            make_csv_text([make_staging_row(**{name: 7})] * 2, [name, *FIELD_NAMES])
        )
    assert (
        load_csv_files(spark, str(tmp_path / "*.csv"), store.location).facts.count()
        == 2
    )
    assert_same_rows(
        store.snapshot()[STAGING].select(EXTRA_COLUMNS),
        [({"Ward": "7"},), ({"Bed": "7"},)],
    )
    csv_paths = tmp_path.glob("store/**/*.csv")
    exported_rows = [
        row
        for csv_path in csv_paths
        for row in csv.DictReader(csv_path.read_text().splitlines())
    ]
    assert sorted(list(row.items())[-1] for row in exported_rows) == [
        ("Bed", "7"),
        ("Ward", "7"),
    ]


@pytest.mark.parametrize(
    ("name", "text", "error"),
    [
        ("_b.csv", make_csv_text([make_staging_row()]), UnreadableFileError),
        ("no bytes.csv", "", MissingColumnsError),
        ("blank.csv", "\r\n\n", MissingColumnsError),
    ],
    ids=["hidden", "empty", "blank"],
)
def test_hidden_and_empty_files_are_not_silently_skipped(
    spark, tmp_path, name, text, error
):
    (tmp_path / "área 1.csv").write_text(make_csv_text([make_staging_row()]))
    (tmp_path / name).write_text(text)
    with pytest.raises(error, match=name.split()[-1]):
        read_csv_files(spark, str(tmp_path))


def test_unclosed_quote_exceeding_size_limit_reports_record_and_file(spark, tmp_path):
    (tmp_path / "ward.csv").write_text('a\n"b\n' + "c\n" * 100)
    with pytest.raises(UnreadableFileError, match="record 1 of .*ward.csv"):
        split_into_records(
            spark.read.text(str(tmp_path), lineSep="\n"), max_record_bytes=100
        )


def test_encoding_error_includes_file_name(spark, tmp_path):
    (tmp_path / "legacy.csv").write_text(
        make_csv_text([make_staging_row(hospital="Clínica Kelwick")]),
        encoding="latin-1",
    )
    with pytest.raises(EncodingError, match="legacy.csv"):
        read_csv_files(spark, str(tmp_path))


def test_export_round_trips_through_spark_and_stdlib_csv(spark, tmp_path):
    texts = [
        " padded\t",
        'a "b", c',
        '"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "back\\slash\\",
        '\\"',
        "#1",
        "N/A",
        "ñ" * 3000,
    ]
    rows = [make_staging_row(patient_name=text, test_results=text) for text in texts]
    rows += [
        make_staging_row(billing_amount=amount)
        for amount in (0.1 + 0.2, 1e-300, 1.2345678901234567e22, -math.inf)
    ]
    rows += [
        make_staging_row(discharge_date=date(987, 1, 1)),
        dict.fromkeys(FIELD_NAMES),
    ]
    round_trip_df = cleaning.cleaned_csv_export(
        spark, write_tables(tmp_path, {STAGING: rows}), str(tmp_path / "out")
    )
    assert_same_rows(round_trip_df, [row.values() for row in rows])

    (csv_path,) = tmp_path.rglob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        header, *records = csv.reader(csv_file)
    assert header == list(HEADERS.values())
    assert [record[0] for record in records] == [
        row["patient_name"] or "" for row in rows
    ]


def test_malformed_upload_records_keep_raw_text(spark, store, tmp_path):
    text = make_csv_text([make_staging_row()]) + 'Cut Off,"never\nclosed'
    uploads.upload_csv_parse(
        spark,
        write_tables(tmp_path, {UPLOADS: [make_upload_row(1, text)] * 2}),
        store.location,
    )
    assert_same_rows(
        store.snapshot()[MALFORMED_RECORDS], [(1, 2, 'Cut Off,"never\nclosed')]
    )


def test_large_upload_is_distributed_across_partitions(spark, as_if_large):
    records_df = split_uploads(
        create_df(
            spark,
            UPLOADS,
            [make_upload_row(1, make_csv_text([make_staging_row()] * 2_000))],
        )
    )
    partition_counts = (
        records_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) < 2_000 / 4
