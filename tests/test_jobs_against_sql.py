"""Compare every job that has reference SQL against DuckDB on realistic, edge-case and empty tables."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    connect_duckdb,
    get_query_plan,
    settings,
)
from wardstar.plans.cleaning import jobs as cleaning
from wardstar.plans.cleaning import sql as cleaning_sql
from wardstar.plans.linkage import jobs as linkage
from wardstar.plans.linkage import sql as linkage_sql
from wardstar.plans.profiling import jobs as profiling
from wardstar.plans.profiling import sql as profiling_sql
from wardstar.plans.reports import jobs as reports
from wardstar.plans.reports import sql as reports_sql
from wardstar.plans.stays import jobs as stays
from wardstar.plans.stays import sql as stays_sql
from wardstar.plans.uploads import jobs as uploads
from wardstar.plans.uploads import sql as uploads_sql
from wardstar.plans.warehouse import jobs as warehouse
from wardstar.plans.warehouse import sql as warehouse_sql
from wardstar.streaming import jobs as streaming
from wardstar.streaming import sql as streaming_sql

REFERENCE_SQL_BY_JOB = {
    uploads.upload_header_check: uploads_sql.HEADER_STATUSES,
    uploads.upload_csv_parse: uploads_sql.PARSED_RECORDS,
    uploads.upload_schema_inference: uploads_sql.COLUMN_TYPES,
    uploads.upload_fault_report: uploads_sql.INVALID_RECORDS,
    uploads.resent_uploads: uploads_sql.DUPLICATE_UPLOADS,
    profiling.raw_preview: profiling_sql.FIRST_RECORDS,
    profiling.column_profile: profiling_sql.COLUMN_PROFILE,
    profiling.numeric_describe: profiling_sql.NUMERIC_SUMMARY,
    profiling.category_value_counts: profiling_sql.CATEGORY_SPELLINGS,
    profiling.raw_quality_report: profiling_sql.QUALITY_FINDINGS,
    profiling.title_prefix_freq: profiling_sql.TITLE_FREQUENCIES,
    profiling.name_suffix_freq: profiling_sql.SUFFIX_FREQUENCIES,
    profiling.duplicate_rows: profiling_sql.EXACT_DUPLICATES,
    profiling.near_duplicate_admissions: profiling_sql.CONFLICTING_VERSIONS,
    profiling.cross_batch_repeats: profiling_sql.CROSS_BATCH_DUPLICATES,
    cleaning.clean_person_names: cleaning_sql.PERSON_NAMES,
    cleaning.clean_hospital_names: cleaning_sql.HOSPITAL_NAMES,
    cleaning.parse_admission_dates: cleaning_sql.PARSED_DATES,
    cleaning.clean_admissions: cleaning_sql.CLEANED_ADMISSIONS,
    cleaning.cleaned_csv_export: cleaning_sql.STAGING_AFTER_CSV,
    cleaning.staging_constraint_check: cleaning_sql.RULE_VIOLATIONS,
    cleaning.negative_billing_impact: cleaning_sql.SIGN_CORRECTION,
    cleaning.cleaning_impact: cleaning_sql.IMPACT_BY_COLUMN,
    cleaning.hospital_spelling_review: cleaning_sql.HOSPITAL_SPELLINGS,
    warehouse.end_to_end_load: warehouse_sql.HOSPITAL_MONTHS_AFTER_LOADING_RAW,
    warehouse.star_first_load: warehouse_sql.SIZES_AFTER_FIRST_LOAD,
    warehouse.star_load_preview: warehouse_sql.EXPECTED_GROWTH,
    warehouse.star_load_replace: warehouse_sql.SIZES_AFTER_REPLACING,
    warehouse.star_load_strict: warehouse_sql.STRICT_LOAD_ATTEMPTS,
    warehouse.batch_backfill_resume: warehouse_sql.LOAD_LOG,
    warehouse.dim_date_merge: warehouse_sql.MERGED_CALENDAR,
    warehouse.fact_key_lookup: warehouse_sql.STAGED_FACTS,
    warehouse.admissions_wide_export: warehouse_sql.WIDE_ADMISSIONS,
    warehouse.warehouse_status: warehouse_sql.TABLE_STATUS,
    warehouse.star_integrity_audit: warehouse_sql.FOREIGN_KEY_AUDIT,
    warehouse.warehouse_constraint_audit: warehouse_sql.CONSTRAINT_VIOLATIONS,
    warehouse.branch_constraint_audit: warehouse_sql.BRANCH_CONSTRAINT_VIOLATIONS,
    warehouse.fact_history_compaction: warehouse_sql.FACTS_WITH_MONTHS,
    warehouse.repeated_facts_purge: warehouse_sql.DUPLICATE_FACTS,
    warehouse.dim_patient_repair: warehouse_sql.DUPLICATE_PATIENTS,
    reports.executive_kpis: reports_sql.KPIS,
    reports.executive_report: reports_sql.EXECUTIVE_SUMMARY,
    reports.report_by_name: reports_sql.REQUESTED_REPORTS,
    reports.dashboard_refresh: reports_sql.DASHBOARD_ENTRIES,
    reports.top_hospitals: reports_sql.TOP_HOSPITALS,
    reports.top_medications: reports_sql.TOP_MEDICATIONS,
    reports.top_doctors: reports_sql.TOP_DOCTORS,
    reports.top_patients: reports_sql.TOP_PATIENTS,
    reports.insurer_share: reports_sql.INSURER_SHARES,
    reports.condition_medication_mix: reports_sql.MEDICATION_MIX,
    reports.monthly_admissions: reports_sql.ADMISSIONS_BY_MONTH,
    reports.monthly_volume_summary: reports_sql.MONTHLY_EXTREMES,
    reports.seasonal_index: reports_sql.SEASONALITY,
    reports.billing_calendar_rollup: reports_sql.CALENDAR_ROLLUP,
    reports.insurer_share_trend: reports_sql.INSURER_QUARTERS,
    reports.billing_by_age_gender: reports_sql.AGE_AND_GENDER_GROUPS,
    reports.patient_value_deciles: reports_sql.VALUE_DECILES,
    reports.stay_and_abnormal_by_condition: reports_sql.STAYS_BY_CONDITION,
    reports.billing_outliers: reports_sql.BILLING_OUTLIERS,
    reports.hospital_scorecard: reports_sql.HOSPITAL_SCORECARD,
    reports.top_doctors_per_hospital: reports_sql.TOP_DOCTORS_BY_HOSPITAL,
    stays.daily_census: stays_sql.DAILY_CENSUS,
    stays.readmissions_30d: stays_sql.READMISSION_RATES,
    stays.overlapping_stays: stays_sql.OVERLAPS,
    linkage.doctor_name_clusters: linkage_sql.DOCTOR_CLUSTERS,
    linkage.patient_identity_clusters: linkage_sql.PATIENT_CLUSTERS,
    streaming.upload_to_report: streaming_sql.UPLOAD_REPORTS,
    streaming.upload_top_hospitals: streaming_sql.TOP_HOSPITALS_AFTER_EACH_UPLOAD,
    streaming.stream_clean_dedupe: streaming_sql.DISTINCT_ADMISSIONS,
    streaming.stream_monthly_admissions: streaming_sql.MONTHLY_ADMISSIONS,
    streaming.stream_daily_quality: streaming_sql.DAILY_QUALITY,
    streaming.stream_hospital_kpis: streaming_sql.HOSPITAL_FIGURES,
}

# Treat the edge-case tables as large so that shuffled and salted plans are also covered.
SPARK_CONF_BY_FIXTURE = {
    "sample_dir": {},
    "awkward_dir": LARGE_TABLE_CONF,
    "empty_dir": {},
}


@pytest.fixture(scope="module", params=SPARK_CONF_BY_FIXTURE)
def runs(request, spark):
    """Yield the data directory, a future per selected job, and the query plans of all written DataFrames.

    Jobs run concurrently because a single job leaves most cores idle.
    """
    data_dir = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    jobs = {
        params["job"]: None
        for params in selected_params
        if params["runs"] == request.param and "job" in params
    }
    dataframe_class = type(spark.range(0))
    write_plans = []
    original_write_getter = dataframe_class.write.fget

    def record_plan_and_get_writer(df):
        write_plans.append(get_query_plan(df))
        return original_write_getter(df)

    def run_job(job):
        result_df = job(spark, data_dir)
        return result_df, result_df.collect()

    with settings(
        spark, SPARK_CONF_BY_FIXTURE[request.param]
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_class, "write", property(record_plan_and_get_writer))
        pool = ThreadPoolExecutor(max_workers=4)
        yield data_dir, {job: pool.submit(run_job, job) for job in jobs}, write_plans
        pool.shutdown(cancel_futures=True)


parametrize_jobs = pytest.mark.parametrize(
    "job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_job_matches_reference_sql(runs, job):
    data_dir, futures, _ = runs
    result_df, rows = futures[job].result()
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(REFERENCE_SQL_BY_JOB[job])
        assert result_df.columns == expected.columns
        assert_same_rows(rows, expected.fetchall())


def assert_no_cross_join_or_forced_broadcast(spark, plan):
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in plan
    ], plan
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1":
        # The only broadcasts still allowed hold one row per range partition of a global ordering.
        assert all(
            "_slice" in columns
            for columns in re.findall(r"\) BroadcastExchange\n(.*)", plan)
        ), plan


@parametrize_jobs
def test_result_plan_is_scalable(spark, runs, job):
    assert_no_cross_join_or_forced_broadcast(
        spark, get_query_plan(runs[1][job].result()[0])
    )


def test_all_write_plans_are_scalable(spark, runs):
    _, futures, write_plans = runs
    wait(futures.values())
    for plan in write_plans:
        assert_no_cross_join_or_forced_broadcast(spark, plan)
