"""Stream uploaded files into the warehouse and generate a report for each upload's sender.

The upload log is published together with the warehouse tables and reports, which makes loading idempotent:
redelivered uploads and replayed micro-batches are already in the log and are skipped.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from wardstar.plans.cleaning.staging import export_csv
from wardstar.plans.reports import after_uploads
from wardstar.plans.uploads.intake import Intake
from wardstar.plans.warehouse.load import add_admissions
from wardstar.plans.warehouse.tables import create_missing_tables
from wardstar.schema import STAGING
from wardstar.session import run_concurrently
from wardstar.sources.scratch import scratch_scope
from wardstar.sources.store import Snapshot, TableStore
from wardstar.streaming.running import run_available_now


def load_uploads(
    uploads_df: DataFrame,
    warehouse: TableStore,
    source_name: str,
    date_format: str | None = None,
    rankings: bool = True,
) -> Snapshot:
    """Process all new uploads on the stream and return a warehouse snapshot, including the upload log and reports.

    Progress is checkpointed per `source_name`, so multiple streams can load into the warehouse sequentially.
    Once hospital `rankings` are enabled for a warehouse, they are maintained for all uploads.
    """
    draft = warehouse.draft()
    intake = Intake(date_format=date_format)
    if after_uploads.UPLOAD_REPORTS not in draft:
        create_missing_tables(draft)
        after_uploads.create_report_tables(draft)
    if rankings and after_uploads.UPLOAD_RANKINGS not in draft:
        with scratch_scope():
            after_uploads.initialize_rankings(draft, intake.log)
    if draft.stored != draft.base.stored:
        draft.publish()
    writer = uploads_df.writeStream.foreachBatch(
        partial(_load_batch, warehouse, intake)
    )
    run_available_now(
        warehouse.spark, writer, f"{warehouse.location}/checkpoints/{source_name}"
    )
    return warehouse.snapshot()


def _load_batch(
    warehouse: TableStore, intake: Intake, deliveries: DataFrame, _batch_id: int
) -> None:
    draft = warehouse.draft()
    with scratch_scope():
        staged = intake.stage(draft, deliveries)
        if draft.added(intake.log).isEmpty():
            return
        run_concurrently(
            draft.spark,
            [
                partial(add_admissions, draft, staged),
                partial(export_csv, draft, draft[STAGING]),
                partial(after_uploads.add_reports, draft, intake.log),
            ],
        )
    after_uploads.mark_facts_reported(draft)
    draft.publish()
