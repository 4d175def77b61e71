"""End-to-end CLI tests, from CSV ingestion to reports."""

from __future__ import annotations

import pytest

from tests.support import (
    assert_same_rows,
    make_csv_text,
    raw,
    make_staging_row,
    write_tables,
)
from wardstar.cli import main
from wardstar.schema import FIELD_NAMES, RAW


@pytest.fixture
def wardstar(spark, capsys):
    """Provide a CLI runner that returns the exit code and captured output, with table cell padding stripped."""

    def run(*args):
        exit_code = main([str(arg) for arg in args])
        captured = capsys.readouterr()
        return exit_code, "|".join(
            cell.strip(" ") for cell in (captured.out + captured.err).split("|")
        )

    return run


@pytest.fixture
def inbox(tmp_path):
    rows = [
        make_staging_row(
            patient_name="dr. velmo BRASK",
            hospital="Kelwick, Clinic and",
            billing_amount=-100.0,
        ),
        make_staging_row(
            patient_name="Velmo Brask MD",
            hospital="Kelwick, Clinic and",
            billing_amount=-100.0,
        ),
        make_staging_row(
            patient_name="Ana Sold", billing_amount=50.005, test_results="Abnormal"
        ),
    ]
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "march.csv").write_text(
        make_csv_text(rows, FIELD_NAMES[::-1])
    )
    return tmp_path / "inbox"


def test_loaded_warehouse_supports_reports_sql_and_jobs(
    spark, wardstar, inbox, tmp_path
):
    warehouse_args = "--warehouse", tmp_path / "warehouse"
    exit_code, output = wardstar("report", "q_doctors", *warehouse_args)
    assert exit_code == 1 and "load a file first" in output

    exit_code, output = wardstar("load", inbox, *warehouse_args)
    assert (
        exit_code == 0
        and "|3|1|0|0|2|150.01|2|" in output
        and "|1|Kelwick Clinic|150.01|2|0.00|50.0|4.0|" in output
    )
    assert (
        "|1|Tuvin Sold|2|150.01|" in wardstar("report", "q_doctors", *warehouse_args)[1]
    )
    assert "|dim_patient|2|2|true|" in wardstar("status", *warehouse_args)[1]
    assert (
        "|Ana Sold|"
        in wardstar(
            "sql", "SELECT min(patient_name) FROM dim_patient", *warehouse_args
        )[1]
    )
    assert "|cleaned_csv|csv|file:" in wardstar("folders", *warehouse_args)[1]
    assert wardstar("compact", *warehouse_args)[0] == 0

    assert (
        wardstar(
            "run",
            "monthly_admissions",
            warehouse_args[1],
            "--save",
            tmp_path / "months",
        )[0]
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "months")), [(2024, 3, "2024-03", 2)]
    )
    assert (
        wardstar(
            "run",
            "monthly_admissions",
            warehouse_args[1],
            "--output",
            tmp_path / "nothing",
        )[0]
        == 1
    )


def test_missing_path_prints_error_instead_of_traceback(wardstar, tmp_path):
    exit_code, output = wardstar(
        "load", tmp_path / "nowhere", "--warehouse", tmp_path / "warehouse"
    )
    assert exit_code == 1 and "Path does not exist" in output


@pytest.mark.parametrize("date_format", ["dd/MM/yyyy", "infer"])
def test_non_iso_dates_require_date_format_option(wardstar, tmp_path, date_format):
    csv_path = tmp_path / "ward.csv"
    csv_path.write_text(
        make_csv_text(
            [
                make_staging_row(
                    date_of_admission="30/01/2024", discharge_date="01/02/2024"
                )
            ]
        )
    )
    load_args = "load", csv_path, "--warehouse", tmp_path / "warehouse", "--strict"
    exit_code, output = wardstar(*load_args)
    assert exit_code == 1 and "unreadable_date(discharge_date): 1" in output
    exit_code, output = wardstar(*load_args, "--date-format", date_format)
    assert exit_code == 0 and "|0.0|2.0|" in output


def test_ambiguous_dates_load_with_warning(wardstar, tmp_path, caplog):
    (tmp_path / "ward.csv").write_text(
        make_csv_text(
            [make_staging_row(date_of_admission="03/04/24", discharge_date="05/04/24")]
        )
    )
    exit_code, output = wardstar(
        "load",
        tmp_path,
        "--warehouse",
        tmp_path / "warehouse",
        "--date-format",
        "infer",
    )
    assert (
        exit_code == 0
        and "|0.0|2.0|" in output
        and "ward.csv has 1 records with ambiguous dates" in caplog.text
    )


def test_ingest_loads_or_rejects_each_file_in_directory(wardstar, inbox, tmp_path):
    (inbox / "march.txt").write_text(make_csv_text([make_staging_row()]))
    (inbox / "legacy.csv").write_text(
        make_csv_text([make_staging_row(hospital="Clínica Kelwick")]),
        encoding="latin-1",
    )
    ingest_args = "ingest", inbox, "--warehouse", tmp_path / "warehouse"
    exit_code, output = wardstar(*ingest_args)
    assert (
        exit_code == 0
        and "|loaded|2|2|150.01|50.0|4.0|" in output
        and output.count("|wrong_type|0|") == 2
    )
    assert "|1|Kelwick Clinic|150.01|" in output

    (inbox / "april.csv").write_text(
        make_csv_text(
            [make_staging_row(date_of_admission="21.4.24", discharge_date="25.4.24")]
        )
    )
    exit_code, output = wardstar(*ingest_args, "--date-format", "infer")
    assert (
        exit_code == 0
        and "|loaded|1|3|250.01|" in output
        and "|1|Kelwick Clinic|250.01|" in output
    )


def test_backfill_rerun_prints_same_log(wardstar, tmp_path):
    backfill_args = (
        "backfill",
        write_tables(tmp_path, {RAW: [raw(1), raw(2)]}),
        "--warehouse",
        tmp_path / "warehouse",
    )
    exit_code, output = wardstar(*backfill_args, "--waves", 3)
    assert exit_code == 0 and "|1|2|1|0|0|1|100.00|" in output
    assert wardstar(*backfill_args) == (exit_code, output)


def test_profile_runs_without_warehouse(wardstar, inbox):
    exit_code, output = wardstar("profile", inbox)
    assert (
        exit_code == 0
        and "|negative|billing_amount|2|" in output
        and "|patient_name|dr.|1|1|" in output
    )
