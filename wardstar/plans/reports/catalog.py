"""Registry of reports that can be requested by name."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstar.errors import NoDataError, UnknownReportError
from wardstar.operators.frames import alias_columns, union_all
from wardstar.plans.reports.periods import admissions_by_month
from wardstar.plans.reports.rankings import insurer_shares, top_doctors, top_medications
from wardstar.plans.warehouse.audit import has_facts
from wardstar.sources.tables import Tables, create_local_df

RESPONSE_SCHEMA = "report string, place int, status string, label string, cases long, total decimal(22,2)"


@dataclass(frozen=True)
class Report:
    """A report's compute function and the source columns for the response's label, cases and total."""

    compute: Callable[[Tables], DataFrame]
    answer_columns: Mapping[str, str]


def _rank_months_chronologically(tables: Tables) -> DataFrame:
    month_rank = F.row_number().over(Window.orderBy("cal_year", "cal_month"))
    return admissions_by_month(tables).withColumn("place", month_rank)


REPORTS = {
    "q1_seasonality": Report(
        _rank_months_chronologically, {"label": "year_month", "cases": "admissions"}
    ),
    "q2_meds": Report(top_medications, {"label": "medication_name", "total": "total"}),
    "q5_insurance": Report(
        insurer_shares, {"label": "provider_name", "total": "total"}
    ),
    "q_doctors": Report(
        top_doctors, {"label": "doctor_name", "cases": "cases", "total": "total"}
    ),
}


def _get_report(name: str, has_data: bool) -> Report:
    if not has_data:
        raise NoDataError("the warehouse holds no admissions yet; load a file first")
    if name not in REPORTS:
        raise UnknownReportError(
            f"there is no report {name!r}; choose from {', '.join(REPORTS)}"
        )
    return REPORTS[name]


def run_report(tables: Tables, name: str) -> DataFrame:
    """Run the named report.

    Raises `NoDataError` if there are no facts; otherwise raises `UnknownReportError` if the name is not registered.
    """
    return _get_report(name, has_facts(tables)).compute(tables)


def run_report_requests(
    spark: SparkSession, tables: Tables, names: Sequence[str]
) -> DataFrame:
    """Run the named reports and union them in a common schema. A rejected request yields one row with the reason."""
    has_data = has_facts(tables)
    result_dfs, error_rows = [], []
    for name in names:
        try:
            report = _get_report(name, has_data)
        except NoDataError:
            error_rows.append((name, 0, "no_data", None, None, None))
        except UnknownReportError:
            error_rows.append((name, 0, "unsupported", None, None, None))
        else:
            output_columns = {
                column: F.col(source)
                for column, source in report.answer_columns.items()
            }
            result_dfs.append(
                report.compute(tables).select(
                    "place",
                    *alias_columns({"report": name, "status": "ok"} | output_columns),
                )
            )
    return union_all([create_local_df(spark, error_rows, RESPONSE_SCHEMA), *result_dfs])
