"""Report jobs that read the warehouse tables from a directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardstar.plans.reports import (
    catalog,
    dashboard,
    headline,
    hospitals,
    patient_sketches,
    patients,
    periods,
    rankings,
)
from wardstar.schema import FACTS, PATIENT
from wardstar.sources.store import open_output_store
from wardstar.sources.tables import TableFolder

# Every report in the catalog, plus one unknown name to demonstrate an unsupported request.
DEFAULT_REQUESTS = (*catalog.REPORTS, "q_unknown")


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute warehouse-wide admissions, billing, abnormal result rate and mean length of stay."""
    return headline.compute_kpis(TableFolder(spark, data_dir))


def executive_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the post-load executive summary: KPIs and the top five hospitals."""
    return headline.publish_executive_report(
        TableFolder(spark, data_dir), open_output_store(spark, output_dir)
    )


def report_by_name(
    spark: SparkSession, data_dir: str, names: Sequence[str] = DEFAULT_REQUESTS
) -> DataFrame:
    """Run the requested reports by catalog name."""
    return catalog.run_report_requests(spark, TableFolder(spark, data_dir), names)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the five dashboard datasets and return them flattened into one DataFrame."""
    return dashboard.flatten_dashboard(
        dashboard.refresh(
            TableFolder(spark, data_dir), open_output_store(spark, output_dir)
        )
    )


def top_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five hospitals by total billing."""
    return rankings.top_hospitals(TableFolder(spark, data_dir))


def top_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten medications by the total billing of their admissions."""
    return rankings.top_medications(TableFolder(spark, data_dir))


def top_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten doctors by total billing, with their case counts."""
    return rankings.top_doctors(TableFolder(spark, data_dir))


def top_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten patient names by total billing, with their admission counts."""
    return rankings.top_patients(TableFolder(spark, data_dir))


def insurer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each insurer's share of billing."""
    return rankings.insurer_shares(TableFolder(spark, data_dir))


def condition_medication_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share and lift of each medication within each condition."""
    return rankings.medication_mix(TableFolder(spark, data_dir))


def monthly_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions per month, in chronological order."""
    return periods.admissions_by_month(TableFolder(spark, data_dir)).orderBy(
        "cal_year", "cal_month"
    )


def monthly_volume_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean monthly admission count and the quietest and busiest months."""
    return periods.monthly_extremes(TableFolder(spark, data_dir))


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal index of admissions for each calendar month across years."""
    return periods.seasonality(TableFolder(spark, data_dir))


def billing_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up admissions, patients and billing at every grain from month to grand total."""
    return periods.calendar_rollup(TableFolder(spark, data_dir))


def insurer_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each insurer's quarterly billing and market share."""
    return periods.insurer_quarters(TableFolder(spark, data_dir))


def billing_by_age_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate admissions and billing by ten-year age band and gender."""
    return patients.age_and_gender_groups(
        rankings.billing_by_member(TableFolder(spark, data_dir), PATIENT)
    )


def patient_value_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total billing and its cumulative share for each decile of patient names."""
    return patients.value_deciles(
        rankings.billing_by_member(TableFolder(spark, data_dir), PATIENT)
    )


def stay_and_abnormal_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, median and p90 length of stay and the abnormal result rate per condition and admission type."""
    return patients.stays_by_condition(TableFolder(spark, data_dir))


def billing_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bills that are high outliers for their condition and likely data entry errors."""
    return patients.find_billing_outliers(TableFolder(spark, data_dir)[FACTS])


def hospital_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scorecard of all hospitals, ranked by billing."""
    return hospitals.build_scorecard(TableFolder(spark, data_dir))


def top_doctors_per_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three doctors by total billing in each hospital."""
    return hospitals.top_doctors_by_hospital(TableFolder(spark, data_dir))


def approx_patients_per_hospital(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish an HLL sketch per hospital and year, and estimate distinct patients from the sketches alone."""
    sketches = patient_sketches.PATIENT_SKETCHES.publish(
        open_output_store(spark, output_dir), TableFolder(spark, data_dir)
    )
    return patient_sketches.estimate_patients(sketches)
