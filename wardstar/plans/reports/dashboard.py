"""The five datasets used by the dashboard."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.amounts import percent, ratio, zero_if_null
from wardstar.functions.dates import format_year_month
from wardstar.operators.frames import alias_columns, union_all
from wardstar.plans.reports.headline import as_totals, kpi_totals
from wardstar.plans.reports.patients import age_and_gender_groups
from wardstar.plans.reports.rankings import billing_by_member, top_names
from wardstar.plans.warehouse.facts import with_period, with_stay
from wardstar.schema import CALENDAR, FACTS, PATIENT
from wardstar.session import run_concurrently
from wardstar.sources.scratch import materialize, scratch_scope
from wardstar.sources.store import Snapshot, TableStore
from wardstar.sources.tables import Tables


def refresh(tables: Tables, target: TableStore) -> Snapshot:
    """Replace all five datasets atomically. They derive from two summaries, so the facts are scanned only twice."""
    by_month_df = (
        as_totals(
            with_stay(
                with_period(tables[FACTS], tables[CALENDAR], "left"), tables[CALENDAR]
            )
        )
        .groupBy("cal_year", "cal_month")
        .agg(
            format_year_month().alias("year_month"),
            F.count("*").alias("admissions"),
            *kpi_totals(),
        )
    )
    with scratch_scope():
        summary_dfs = (by_month_df, billing_by_member(tables, PATIENT))
        monthly_df, patients_df = run_concurrently(
            target.spark, [partial(materialize, df) for df in summary_dfs]
        )
        return target.replace_tables(
            {
                "monthly_volume": monthly_df.select(
                    "year_month", "admissions"
                ).dropna(),
                "top_patients": top_names(patients_df, "patient_name", 10),
                "mean_stay": monthly_df.agg(
                    zero_if_null(F.sum("dated_facts")).alias("admissions"),
                    ratio(F.sum("days_stayed"), F.sum("dated_facts")).alias("avg_stay"),
                ),
                "abnormal_share": monthly_df.agg(
                    zero_if_null(F.sum("admissions")).alias("admissions"),
                    percent(F.sum("abnormal_facts"), F.sum("admissions")).alias(
                        "abnormal_pct"
                    ),
                ),
                "billing_by_age_gender": age_and_gender_groups(patients_df),
            }
        )


def flatten_dashboard(dashboard: Tables) -> DataFrame:
    """Union the five datasets into one DataFrame for tools that accept only a single table."""

    def to_common_schema(
        question: str, table: str, label: object, measure: object, gender: object = None
    ) -> DataFrame:
        string_columns = {"question": question, "label": label, "gender": gender}
        return dashboard[table].select(
            *alias_columns(
                {
                    name: F.lit(value).cast("string")
                    for name, value in string_columns.items()
                }
            ),
            "admissions",
            F.lit(measure).cast("double").alias("measure"),
        )

    return union_all(
        [
            to_common_schema("q1", "monthly_volume", F.col("year_month"), None),
            to_common_schema(
                "q2", "top_patients", F.col("patient_name"), F.col("total")
            ),
            to_common_schema("q3", "mean_stay", "all", F.col("avg_stay")),
            to_common_schema("q4", "abnormal_share", "all", F.col("abnormal_pct")),
            to_common_schema(
                "q5",
                "billing_by_age_gender",
                F.col("age_from"),
                F.col("total"),
                F.col("gender"),
            ),
        ]
    )
