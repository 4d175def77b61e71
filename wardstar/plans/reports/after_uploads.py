"""Per-upload reports for senders: KPIs and top hospitals as of each upload.

Reports are running totals of per-upload deltas, which avoids rescanning the fact table. An out-of-order upload
triggers recomputation of the reports for uploads received after it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardstar.functions.amounts import to_cents
from wardstar.functions.dates import date_id, stay_days
from wardstar.operators.frames import union_all
from wardstar.operators.leaders import running_top_n
from wardstar.operators.ordering import with_running_totals
from wardstar.plans.reports.headline import (
    KPI_TOTALS,
    TOTALS_BY_STAY,
    as_totals,
    kpi_totals,
    derive_kpis,
    merged_totals,
)
from wardstar.plans.uploads.headers import ARRIVAL_ORDER
from wardstar.plans.uploads.intake import LOADED
from wardstar.plans.warehouse.facts import with_stay
from wardstar.schema import (
    CALENDAR,
    DATE_FIELDS,
    DATE_IDS,
    FACTS,
    HOSPITAL,
    TIMESTAMP,
    STAGING,
    TOTAL_AMOUNT,
)
from wardstar.session import run_concurrently
from wardstar.sources.store import Draft
from wardstar.sources.stored_rows import StoredRows

UPLOAD_REPORTS = "upload_reports"
UPLOAD_RANKINGS = "upload_rankings"
NUM_TOP_HOSPITALS = 5

# State tables: per-upload deltas by hospital, totals over all facts, and the first upload containing each new date.
_UPLOAD_DELTAS_TABLE = "totals_by_upload"
_CURRENT_TOTALS_TABLE = "totals_after_uploads"
_NEW_DAYS_TABLE = "days_from_uploads"

_TOTALS_BOOKMARK = f"bookmark.{_CURRENT_TOTALS_TABLE}"
_CURRENT_TOTALS_KEY = ("hospital_name", *DATE_IDS.values())
_METRIC_COLUMNS = ("admissions", "total", *KPI_TOTALS)
_ARRIVAL_SCHEMA = "received_at timestamp_ntz, upload_id long"
_TOTALS_SCHEMA = (
    "hospital_name string, admissions long, total decimal(22,2), "
    "dated_facts long, dated_billing decimal(22,2), abnormal_facts long, days_stayed long"
)
_RANKING_SCHEMA = (
    f"{_ARRIVAL_SCHEMA}, place int, hospital_name string, total decimal(22,2)"
)
_SCHEMAS = {
    UPLOAD_REPORTS: f"{_ARRIVAL_SCHEMA}, status string, rows_loaded long, "
    "total_records long, total_billing decimal(22,2), abnormal_rate double, avg_stay double",
    _UPLOAD_DELTAS_TABLE: f"{_ARRIVAL_SCHEMA}, {_TOTALS_SCHEMA}",
    _NEW_DAYS_TABLE: f"date_id long, full_date date, arrival struct<{_ARRIVAL_SCHEMA}>",
}


def create_report_tables(draft: Draft) -> None:
    for name, schema in _SCHEMAS.items():
        draft.replace(name, StoredRows(StructType.fromDDL(schema)))


def _get_previous_totals(draft: Draft) -> DataFrame:
    """Return the totals of previously loaded facts, with undated facts grouped by their date ids.

    The fact table is scanned only if another job has changed it since the last upload.
    """
    snapshot = draft.base
    if (
        _CURRENT_TOTALS_TABLE in snapshot
        and snapshot.notes[_TOTALS_BOOKMARK] == snapshot.stored[FACTS].bookmark
    ):
        return snapshot[_CURRENT_TOTALS_TABLE]
    stay_totals_df = TOTALS_BY_STAY.of(snapshot[FACTS], snapshot[CALENDAR]).join(
        snapshot[HOSPITAL.table], "hospital_id", "left"
    )
    totals_df = stay_totals_df.groupBy(*_CURRENT_TOTALS_KEY).agg(
        *merged_totals("admissions", "total"), *kpi_totals()
    )
    return draft.replace(_CURRENT_TOTALS_TABLE, totals_df).read(draft.spark)


def _record_new_days(draft: Draft, staged: DataFrame) -> DataFrame:
    """Store the first `arrival` of each date introduced by an upload and return the post-load calendar."""
    calendar_df = draft.base[CALENDAR].select("date_id", "full_date")
    recorded_days_df = draft.base[_NEW_DAYS_TABLE]
    base_days_df = calendar_df.join(recorded_days_df, "date_id", "anti")
    staged_days_df = (
        staged.select(
            F.struct(*ARRIVAL_ORDER).alias("arrival"),
            F.explode(F.array(*DATE_FIELDS)).alias("full_date"),
        )
        .dropna(subset="full_date")
        .withColumn("date_id", date_id("full_date"))
        .join(base_days_df, "date_id", "anti")
    )
    first_seen_df = (
        staged_days_df.unionByName(recorded_days_df)
        .groupBy("date_id", "full_date")
        .agg(F.min("arrival").alias("arrival"))
    )
    return union_all(
        [base_days_df, draft.replace(_NEW_DAYS_TABLE, first_seen_df).read(draft.spark)]
    )


def _record_upload_deltas(draft: Draft, staged: DataFrame) -> None:
    """Append each new upload's deltas by hospital. If a date id is in the calendar, the calendar's date is used."""
    for field in DATE_FIELDS:
        calendar_df = draft.base[CALENDAR].select("date_id", "full_date")
        joined_df = staged.withColumn("date_id", date_id(field)).join(
            calendar_df, "date_id", "left"
        )
        staged = joined_df.withColumn(field, F.coalesce("full_date", field)).drop(
            *calendar_df.columns
        )
    facts_df = as_totals(
        staged.withColumns(
            {"stay_days": stay_days(), "billing_amount": to_cents("billing_amount")}
        )
    )
    by_hospital = facts_df.groupBy(
        *ARRIVAL_ORDER, F.col("hospital").alias("hospital_name")
    )
    draft.append(
        _UPLOAD_DELTAS_TABLE,
        by_hospital.agg(*merged_totals("admissions", "total"), *kpi_totals()),
    )


def _find_pending_reports(
    new: DataFrame, earlier_reports: DataFrame
) -> tuple[Column, bool]:
    """Return a filter for uploads received at or after the earliest new one, and whether any already has a report."""
    (min_received_at,) = new.select(F.min("received_at").cast("string")).first()
    is_pending = F.col("received_at") >= F.lit(min_received_at).cast(TIMESTAMP)
    return is_pending, not earlier_reports.filter(is_pending).isEmpty()


def _compute_newly_dated_deltas(
    totals_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Compute KPI deltas for previously undated facts, attributed to the upload that supplies their last missing date."""
    dated_df = with_stay(
        totals_df.select("admissions", "total", *DATE_IDS.values()),
        calendar_df,
        "inner",
    )
    for key in DATE_IDS.values():
        dated_df = dated_df.join(
            calendar_df.select(
                F.col("date_id").alias(key), F.col("arrival").alias(f"{key}_since")
            ),
            key,
        )
    arrival = F.greatest(*(f"{key}_since" for key in DATE_IDS.values()))
    attributed_df = dated_df.withColumns(
        {name: arrival[name] for name in ARRIVAL_ORDER} | {"abnormal": F.lit(0)}
    )
    return attributed_df.groupBy(*ARRIVAL_ORDER).agg(*kpi_totals())


def _compute_running_kpis(changes: DataFrame, uploads: DataFrame) -> DataFrame:
    by_upload = union_all([changes, uploads.select(*ARRIVAL_ORDER)]).groupBy(
        *ARRIVAL_ORDER
    )
    total_columns = {name: F.col(name) for name in KPI_TOTALS}
    running_totals_df = with_running_totals(
        by_upload.agg(*merged_totals(*total_columns)), ARRIVAL_ORDER, total_columns
    )
    return (
        running_totals_df.join(uploads, list(ARRIVAL_ORDER))
        .withColumns(
            {
                name: F.when(F.col("status") == LOADED, F.col(name))
                for name in KPI_TOTALS
            }
        )
        .select(*ARRIVAL_ORDER, "status", "rows_loaded", *derive_kpis())
    )


def _rank_top_hospitals(changes: DataFrame, uploads: DataFrame) -> DataFrame:
    """Rank the top hospitals by cumulative billing as of each loaded upload.

    Cleaned amounts are never negative, so a hospital's running total never decreases.
    """
    deltas_df = changes.dropna(subset="hospital_name").filter(F.col("admissions") > 0)
    amounts_df = deltas_df.select(
        *ARRIVAL_ORDER, F.col("hospital_name").alias("name"), "total"
    )
    scores_df = with_running_totals(
        amounts_df, ARRIVAL_ORDER, {"score": F.col("total")}, ["name"]
    ).drop("total")
    loaded_uploads_df = uploads.filter(F.col("status") == LOADED).select(*ARRIVAL_ORDER)
    ranked_df = running_top_n(
        union_all([scores_df, loaded_uploads_df]), ARRIVAL_ORDER, NUM_TOP_HOSPITALS
    ).dropna(subset="upload_id")
    output_columns = F.col("name").alias("hospital_name"), F.col("score").cast(
        TOTAL_AMOUNT
    ).alias("total")
    return ranked_df.select(*ARRIVAL_ORDER, "place", *output_columns)


def _get_deltas_with_baseline(
    draft: Draft, previous_totals_df: DataFrame, is_pending: Column
) -> DataFrame:
    """Return pending upload deltas and the preceding baseline totals, which have a null `received_at` and sort first."""
    negated_deltas_df = (
        draft.base[_UPLOAD_DELTAS_TABLE]
        .filter(is_pending)
        .withColumns({name: -F.col(name) for name in _METRIC_COLUMNS})
    )
    baseline_df = (
        union_all([previous_totals_df, negated_deltas_df])
        .groupBy("hospital_name")
        .agg(*merged_totals(*_METRIC_COLUMNS))
    )
    return union_all([baseline_df, draft[_UPLOAD_DELTAS_TABLE].filter(is_pending)])


def initialize_rankings(draft: Draft, log: str) -> None:
    """Backfill hospital rankings for existing uploads and enable rankings for all subsequent reports."""
    if log in draft:
        draft.replace(
            UPLOAD_RANKINGS,
            _rank_top_hospitals(
                _get_deltas_with_baseline(
                    draft, draft[_CURRENT_TOTALS_TABLE], F.lit(True)
                ),
                draft[log],
            ),
        )
    else:
        draft.replace(UPLOAD_RANKINGS, StoredRows(StructType.fromDDL(_RANKING_SCHEMA)))


def add_reports(draft: Draft, log: str) -> None:
    """Write reports for the uploads logged and staged in the draft. Safe to run while their facts are being written."""
    new_uploads_df = draft.added(log)
    staged_df = draft[STAGING].join(new_uploads_df.select(*ARRIVAL_ORDER), "upload_id")
    previous_totals_df, calendar_df, (is_pending, has_stale_reports), _ = (
        run_concurrently(
            draft.spark,
            [
                partial(_get_previous_totals, draft),
                partial(_record_new_days, draft, staged_df),
                partial(_find_pending_reports, new_uploads_df, draft[UPLOAD_REPORTS]),
                partial(_record_upload_deltas, draft, staged_df),
            ],
        )
    )
    uploads_df = draft[log].filter(is_pending)
    deltas_df = _get_deltas_with_baseline(draft, previous_totals_df, is_pending)

    def write_report(
        table: str,
        build_report: Callable[[DataFrame, DataFrame], DataFrame],
        input_df: DataFrame,
    ) -> None:
        if has_stale_reports:
            draft.replace(
                table,
                draft.base[table]
                .filter(~is_pending)
                .unionByName(build_report(input_df, uploads_df)),
            )
        else:
            draft.append(table, build_report(input_df, uploads_df))

    updated_totals_df = (
        union_all([previous_totals_df, draft.added(_UPLOAD_DELTAS_TABLE)])
        .groupBy(*_CURRENT_TOTALS_KEY)
        .agg(*merged_totals(*_METRIC_COLUMNS))
    )
    writes = [
        partial(draft.replace, _CURRENT_TOTALS_TABLE, updated_totals_df),
        partial(
            write_report,
            UPLOAD_REPORTS,
            _compute_running_kpis,
            union_all(
                [
                    deltas_df,
                    _compute_newly_dated_deltas(previous_totals_df, calendar_df),
                ]
            ),
        ),
    ]
    if UPLOAD_RANKINGS in draft:
        writes.append(
            partial(write_report, UPLOAD_RANKINGS, _rank_top_hospitals, deltas_df)
        )
    run_concurrently(draft.spark, writes)


def mark_facts_reported(draft: Draft) -> None:
    """Update the bookmark to record that the stored totals are in sync with the draft's fact table."""
    draft.notes[_TOTALS_BOOKMARK] = draft.stored[FACTS].bookmark
