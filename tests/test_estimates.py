"""Test approximate and iterative algorithms against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.support import assert_same_rows, compute_exact_page_rank, fetch_sql_rows
from wardstar.plans.profiling import jobs as profiling
from wardstar.plans.profiling.sketches import NAME_FIELDS
from wardstar.plans.profiling.sql import EXACT_DIMENSION_SIZES
from wardstar.plans.reports import jobs as reports
from wardstar.plans.reports.sql import EXACT_PATIENTS_PER_HOSPITAL
from wardstar.plans.stays import jobs as stays
from wardstar.plans.stays.sql import TRANSFER_ROUTES
from wardstar.schema import NUMERIC_FIELDS


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    estimates = profiling.approx_numeric_quantiles(spark, data_dir).collect()
    assert [row[:2] for row in estimates] == [
        (name, pct) for name in NUMERIC_FIELDS for pct in (1, 25, 50, 75, 99)
    ]
    for name, pct, n, estimate in estimates:
        query = f"SELECT {name} FROM admissions_raw WHERE NOT isnan({name}::DOUBLE) ORDER BY 1"
        values = [value for (value,) in fetch_sql_rows(data_dir, query)]
        assert n == len(values) and estimate in (values or [None])
        assert bisect_left(values, estimate) <= (pct / 100 + 0.001) * n
        assert bisect_right(values, estimate) >= (pct / 100 - 0.001) * n


def test_dimension_sizes_are_within_five_percent(spark, data_dir):
    estimates = dict(profiling.approx_dimension_sizes(spark, data_dir).collect())
    assert estimates == pytest.approx(
        dict(fetch_sql_rows(data_dir, EXACT_DIMENSION_SIZES)), rel=0.05, abs=2
    )


def test_frequent_values_include_all_heavy_hitters_and_exclude_rare_values(
    spark, data_dir
):
    rows = fetch_sql_rows(
        data_dir, f"SELECT {', '.join(NAME_FIELDS)} FROM admissions_raw"
    )
    counts = Counter(
        (name, value)
        for row in rows
        for name, value in zip(NAME_FIELDS, row)
        if value is not None
    )
    estimates = {
        row[:2]: row.estimate
        for row in profiling.approx_frequent_values(spark, data_dir).collect()
    }
    assert estimates.keys() >= {
        value for value, n in counts.items() if n >= 0.005 * len(rows)
    }
    for value, estimate in estimates.items():
        assert counts[value] >= 0.004 * len(rows) and abs(
            estimate - counts[value]
        ) <= 0.001 * len(rows)


def test_patients_per_hospital_are_within_five_percent(spark, data_dir):
    exact_counts = {
        row[:2]: row[2:]
        for row in fetch_sql_rows(data_dir, EXACT_PATIENTS_PER_HOSPITAL)
    }
    estimates = reports.approx_patients_per_hospital(spark, data_dir).collect()
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        admissions, patients = exact_counts[row.hospital_id, row.cal_year]
        assert row.grain == ("hospital_year", "hospital", "total")[row[1:3].count(None)]
        assert row.admissions == admissions and row.patients == pytest.approx(
            patients, rel=0.05, abs=2
        )


def test_transfer_scores_match_exact_page_rank(spark, data_dir):
    hospitals = dict(
        fetch_sql_rows(data_dir, "SELECT hospital_id, hospital_name FROM dim_hospital")
    )
    routes = fetch_sql_rows(data_dir, TRANSFER_ROUTES)
    scores = compute_exact_page_rank(list(hospitals), routes) if hospitals else {}
    transfers_in, transfers_out = Counter(), Counter()
    for source, target, transfers in routes:
        transfers_out[source] += transfers
        transfers_in[target] += transfers
    assert_same_rows(
        stays.hospital_transfer_rank(spark, data_dir),
        [
            (
                hospital_id,
                name,
                transfers_in[hospital_id],
                transfers_out[hospital_id],
                scores[hospital_id],
            )
            for hospital_id, name in hospitals.items()
        ],
    )
