"""Test that models beat simple baselines on a holdout year without data leakage."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pandas as pd
import pytest

from tests.awkward import make_calendar_row, date_id
from tests.support import connect_duckdb, write_tables
from wardstar.functions.sql import DENORMALIZED_FACTS
from wardstar.plans.models import jobs, predictions
from wardstar.schema import CALENDAR, FACTS, PATIENT
from wardstar.sources.tables import TableFolder

DAYS = [date(2020, 1, 1) + timedelta(offset) for offset in range(1_900)]
HELD_OUT_YEAR = 2024


def warehouse(holdout_overrides=None):
    """Generate admissions that peak in summer; age and urgency drive results and stays, hospitals drive billing."""
    rng = Random(11)
    ages = [
        rng.choice([-1, 999, None]) if patient_id % 50 == 0 else rng.randrange(95)
        for patient_id in range(3_000)
    ]
    admission_days = [
        day
        for day in DAYS
        if day.year <= HELD_OUT_YEAR
        for _ in range(2 if day.month in (7, 8) else 1)
    ]
    facts = []
    for admission_id in range(7_000):
        patient_id, hospital_index, admission_date = (
            rng.randrange(len(ages)),
            rng.randrange(12),
            rng.choice(admission_days),
        )
        is_urgent = rng.random() < 0.4
        frailty = (ages[patient_id] if patient_id % 50 else 50) / 100 + is_urgent / 2
        stay_days = round((1 + 12 * frailty) * rng.lognormvariate(0, 0.2))
        fact = {
            "patient_id": patient_id,
            "hospital_id": 2**40 + hospital_index,
            "condition_id": rng.randrange(
                6 if admission_date.year == HELD_OUT_YEAR else 5
            ),
            "admission_type": (
                rng.choice(["Urgent", "URGENT "]) if is_urgent else "Planned"
            ),
            "admission_date_id": date_id(admission_date),
            "discharge_date_id": date_id(admission_date + timedelta(stay_days)),
            "test_results": "Abnormal" if rng.random() < frailty / 2 else "Normal",
            "billing_amount": Decimal(
                round(
                    (stay_days + 1)
                    * (hospital_index + 1)
                    * 100
                    * rng.lognormvariate(0, 0.2)
                )
            ),
        }
        if admission_date.year == HELD_OUT_YEAR:
            fact |= holdout_overrides or {}
        null_fields = {
            name: None
            for name in fact
            if name != "billing_amount" and rng.random() < 0.01
        }
        facts.append(fact | null_fields | {"admission_id": admission_id})
    patients = [
        {"patient_id": patient_id, "patient_name": "Ana Sold", "age": age}
        for patient_id, age in enumerate(ages)
    ]
    return {
        FACTS: facts,
        PATIENT.table: patients,
        CALENDAR: [make_calendar_row(day) for day in DAYS],
    }


@pytest.fixture(scope="module")
def built_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("built"), warehouse())


@pytest.fixture(scope="module")
def tampered_dir(tmp_path_factory):
    """Map column names to copies of the warehouse with that column overwritten in the holdout year."""
    label_overrides = {
        "test_results": "Abnormal",
        "billing_amount": Decimal(1),
        "discharge_date_id": date_id(DAYS[-1]),
    }
    return {
        column: write_tables(
            tmp_path_factory.mktemp("tampered"), warehouse({column: value})
        )
        for column, value in (label_overrides | {"hospital_id": 2**40}).items()
    }


@pytest.fixture(params=["built_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def split_train_holdout(data_dir, label_expr, predicate):
    with connect_duckdb(data_dir) as conn:
        facts_pdf = conn.sql(
            f"SELECT *, ({label_expr})::DOUBLE AS outcome FROM {DENORMALIZED_FACTS} WHERE {predicate}"
        ).df()
    facts_pdf = (
        facts_pdf.dropna(subset="cal_year").set_index("admission_id").sort_index()
    )
    is_latest_year = facts_pdf.cal_year == facts_pdf.cal_year.max()
    return facts_pdf[~is_latest_year], facts_pdf[is_latest_year]


def get_validated_predictions(holdout_pdf, result_df):
    """Check that the result contains every holdout fact with its true label, then return the predictions."""
    rows = np.array(sorted(result_df.collect()), dtype=object)
    assert rows[:, 0].tolist() == holdout_pdf.index.tolist()
    assert rows[:, 1].astype(float) == pytest.approx(holdout_pdf.outcome.to_numpy())
    predicted = rows[:, 2].astype(float)
    assert np.isfinite(predicted).all() and predicted.min() >= 0
    return predicted


def predict_condition_mean(train_pdf, holdout_pdf):
    return holdout_pdf.condition_id.map(
        train_pdf.groupby("condition_id").outcome.mean()
    ).fillna(train_pdf.outcome.mean())


def test_abnormal_result_model_beats_condition_mean_baseline(spark, data_dir):
    train_pdf, holdout_pdf = split_train_holdout(
        data_dir, "test_results = 'Abnormal'", "test_results IS NOT NULL"
    )
    predicted = get_validated_predictions(
        holdout_pdf, jobs.abnormal_result_model(spark, data_dir)
    )
    baseline = predict_condition_mean(train_pdf, holdout_pdf)
    assert predicted.max() <= 1
    assert ((predicted - holdout_pdf.outcome) ** 2).mean() <= 0.98 * (
        (baseline - holdout_pdf.outcome) ** 2
    ).mean()


def test_stay_length_model_beats_condition_mean_baseline(spark, data_dir):
    train_pdf, holdout_pdf = split_train_holdout(
        data_dir, "stay_days", "stay_days >= 0"
    )
    predicted = get_validated_predictions(
        holdout_pdf, jobs.stay_length_model(spark, data_dir)
    )
    baseline = predict_condition_mean(train_pdf, holdout_pdf)
    assert (
        abs(predicted - holdout_pdf.outcome).mean()
        <= 0.97 * abs(baseline - holdout_pdf.outcome).mean()
    )


def test_billing_model_beats_flat_daily_rate_baseline(spark, data_dir):
    train_pdf, holdout_pdf = split_train_holdout(
        data_dir, "billing_amount", "stay_days >= 0"
    )
    predicted = get_validated_predictions(
        holdout_pdf, jobs.expected_billing_model(spark, data_dir)
    )
    baseline = (
        (holdout_pdf.stay_days + 1)
        * train_pdf.outcome.sum()
        / (train_pdf.stay_days + 1).sum()
    )
    assert (
        abs(predicted - holdout_pdf.outcome).mean()
        <= 0.9 * abs(baseline - holdout_pdf.outcome).mean()
    )


@pytest.mark.parametrize(
    ("task", "column"),
    [
        (predictions.ABNORMAL_RESULT, "test_results"),
        (predictions.STAY_LENGTH, "discharge_date_id"),
        (predictions.EXPECTED_BILLING, "billing_amount"),
    ],
    ids=["result", "stay", "bill"],
)
def test_saved_model_matches_model_retrained_with_altered_holdout_labels(
    spark, built_dir, tampered_dir, store, task, column
):
    tables = TableFolder(spark, built_dir)
    predictions.train_and_score_latest_year(task, tables, store)
    examples_df = predictions.build_examples(
        task, task.facts(tables).drop(task.outcome), tables
    )
    scored_df = predictions.score(
        task, predictions.load_model(store, task), examples_df
    )
    original_scores = dict(scored_df.collect())
    rescored_df = predictions.train_and_score_latest_year(
        task, TableFolder(spark, tampered_dir[column]), store
    )
    tampered_scores = dict(rescored_df.drop(task.outcome).collect())
    assert tampered_scores and tampered_scores == pytest.approx(
        {
            admission_id: original_scores[admission_id]
            for admission_id in tampered_scores
        }
    )


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    train_pdf, holdout_pdf = split_train_holdout(
        data_dir, "1", "hospital_id IS NOT NULL"
    )
    counts = (
        pd.concat([train_pdf, holdout_pdf])
        .groupby(["hospital_id", "cal_year", "cal_month"])
        .size()
        .to_dict()
    )
    rows = jobs.monthly_admissions_forecast(spark, data_dir).collect()
    assert (
        len({row[:3] for row in rows})
        == len(rows)
        == 12 * train_pdf.hospital_id.nunique()
    )
    assert all(
        row.admissions == counts.get(row[:3], 0) and row.forecast >= 0 for row in rows
    )
    forecast_errors = [row.forecast - row.admissions for row in rows]
    baseline_errors = [
        counts.get((row.hospital_id, row.cal_year - 1, row.cal_month), 0)
        - row.admissions
        for row in rows
    ]
    assert np.linalg.norm(forecast_errors) <= 0.95 * np.linalg.norm(baseline_errors)


def test_forecast_has_no_holdout_leakage(spark, built_dir, tampered_dir):
    original_forecast, tampered_forecast = (
        {
            row[:3]: row.forecast
            for row in jobs.monthly_admissions_forecast(spark, input_dir).collect()
        }
        for input_dir in (built_dir, tampered_dir["hospital_id"])
    )
    assert tampered_forecast == pytest.approx(original_forecast)


def test_segments_have_low_within_cluster_variance_and_published_sizes(
    spark, data_dir, store
):
    patients_pdf = jobs.patient_segments(spark, data_dir, store.location).toPandas()
    log_billing = np.log1p(patients_pdf.total_billing.astype(float).abs())
    features = pd.DataFrame(
        {
            "age": patients_pdf.age,
            "admissions": np.log(patients_pdf.admissions),
            "billing": log_billing,
        }
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(patients_pdf.segment).transform("mean")
    assert patients_pdf.age.between(0, 120).all() and set(patients_pdf.segment) == set(
        range(5)
    )
    assert (residuals**2).to_numpy().sum() <= 0.4 * (features**2).to_numpy().sum()
    sizes_df = store.snapshot()[jobs.SEGMENT_CENTRES].select("segment", "patients")
    assert dict(sizes_df.collect()) == patients_pdf.segment.value_counts().to_dict()


def test_near_identical_patients_populate_all_segments(spark, tmp_path):
    amounts = [Decimal(0), *(Decimal(1_000_000 + offset) for offset in range(600))]
    tables = {
        PATIENT.table: [
            {"patient_id": patient_id, "patient_name": "Ana Sold", "age": 40}
            for patient_id in range(len(amounts))
        ],
        FACTS: [
            {"admission_id": i, "patient_id": i, "billing_amount": amount}
            for i, amount in enumerate(amounts)
        ],
    }
    segmented_df = jobs.patient_segments(spark, write_tables(tmp_path, tables))
    assert {row.segment for row in segmented_df.collect()} == set(range(5))


def test_single_year_is_scored_without_training_data(spark, tmp_path):
    tables = warehouse()
    tables[CALENDAR] = [
        day for day in tables[CALENDAR] if day["cal_year"] == HELD_OUT_YEAR
    ]
    scored_df = jobs.abnormal_result_model(spark, write_tables(tmp_path, tables))
    assert {row.probability for row in scored_df.collect()} == {0.5}


@pytest.mark.parametrize(
    "job",
    [
        jobs.expected_billing_model,
        jobs.monthly_admissions_forecast,
        jobs.patient_segments,
    ],
)
def test_empty_warehouse_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
