"""The command line: `python -m wardstar COMMAND`."""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.errors import ConfigurationError, WardstarError
from wardstar.functions.date_formats import INFERRED
from wardstar.plans.profiling import columns, findings
from wardstar.plans.reports import catalog
from wardstar.plans.reports.after_uploads import UPLOAD_RANKINGS, UPLOAD_REPORTS
from wardstar.plans.reports.jobs import executive_report
from wardstar.plans.uploads.headers import ARRIVAL_ORDER
from wardstar.plans.uploads.intake import Intake
from wardstar.plans.warehouse import audit, maintenance
from wardstar.plans.warehouse.backfill import Backfill
from wardstar.plans.warehouse.load import LoadMode, load_csv_files
from wardstar.schema import RAW
from wardstar.session import build_session
from wardstar.sources.csv_files import read_csv_files, stream_files_as_uploads
from wardstar.sources.scratch import materialize
from wardstar.sources.store import TableStore
from wardstar.sources.stored_rows import write_rows
from wardstar.sources.tables import TableFolder, create_views, create_local_df
from wardstar.streaming.uploads import load_uploads

JOB_MODULES = (
    "wardstar.plans.uploads.jobs",
    "wardstar.plans.profiling.jobs",
    "wardstar.plans.cleaning.jobs",
    "wardstar.plans.warehouse.jobs",
    "wardstar.plans.reports.jobs",
    "wardstar.plans.stays.jobs",
    "wardstar.plans.linkage.jobs",
    "wardstar.plans.models.jobs",
    "wardstar.streaming.jobs",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of the job modules, by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in inspect.getmembers(
            importlib.import_module(module), inspect.isfunction
        )
        if job.__module__ == module and not name.startswith("_")
    }


def _profile(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    """Explore CSV files without loading them."""
    raw = materialize(read_csv_files(spark, options.source))
    steps = (
        columns.profile_columns,
        columns.describe,
        findings.quality_report,
        findings.title_frequencies,
        findings.suffix_frequencies,
    )
    return [step(raw) for step in steps]


def _load(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    """Clean and load CSV files; show what became of their rows, and the executive report."""
    load = load_csv_files(
        spark,
        options.source,
        options.warehouse,
        options.mode,
        options.strict,
        options.date_format,
    )
    return [
        load.summary(),
        executive_report(spark, options.warehouse, output_dir=options.warehouse),
    ]


def _ingest(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    """Load the files that are new in a folder, each whole or not at all; show their fate, figures and top hospitals."""
    uploads = stream_files_as_uploads(spark, options.source)
    warehouse = load_uploads(
        uploads, TableStore(spark, options.warehouse), "inbox", options.date_format
    )
    latest_first = [F.desc(name) for name in ARRIVAL_ORDER]
    shown = {
        Intake.log: latest_first,
        UPLOAD_REPORTS: latest_first,
        UPLOAD_RANKINGS: [*latest_first, "place"],
    }
    return [
        warehouse[name].orderBy(*order).drop("received_at")
        for name, order in shown.items()
        if name in warehouse
    ]


def _backfill(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    """Load the batches of a raw table that are not loaded yet, and show the load log."""
    backfill = Backfill(
        TableStore(spark, options.warehouse), TableFolder(spark, options.tables)[RAW]
    )
    return [backfill.run(options.waves).orderBy("batch_id")]


def _report(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    """Show one report of the menu."""
    return [
        catalog.run_report(TableFolder(spark, options.warehouse), options.name).orderBy(
            "place"
        )
    ]


def _status(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    """Show the size of each warehouse table."""
    return [audit.status(spark, TableFolder(spark, options.warehouse))]


def _folders(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    """Show where each published table lies at present, for tools that read its files directly."""
    published = TableStore(spark, options.warehouse).snapshot().stored
    folders = [
        (name, rows.file_format, folder)
        for name, rows in published.items()
        for folder in rows.folders
    ]
    return [
        create_local_df(
            spark, folders, "table_name string, format string, folder string"
        )
    ]


def _compact(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    """Merge the folders of many small loads, and list the folders that are no longer read."""
    warehouse = TableStore(spark, options.warehouse)
    maintenance.compact(warehouse)
    return [
        create_local_df(
            spark,
            [(folder,) for folder in warehouse.unused_folders()],
            "unused_folder string",
        )
    ]


def _save_if_requested(result: DataFrame, folder: str | None) -> DataFrame:
    return write_rows(result, folder).read(result.sparkSession) if folder else result


def _sql(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    """Query the warehouse, its staging table, its logs and its quarantine with Spark SQL."""
    create_views(TableFolder(spark, options.warehouse))
    return [_save_if_requested(spark.sql(options.statement), options.save)]


def _run(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    """Run any job on a warehouse or on a folder of tables."""
    job = discover_jobs()[options.job]
    target = {"output_dir": options.output} if options.output else {}
    if not target.keys() <= inspect.signature(job).parameters.keys():
        raise ConfigurationError(
            f"{options.job} publishes no tables, so it takes no --output"
        )
    return [_save_if_requested(job(spark, options.tables, **target), options.save)]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardstar", description="Hospital admissions on Spark."
    )
    commands = parser.add_subparsers(required=True)

    def command(
        action: Callable, uses_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        added.add_argument(
            "--rows", type=int, default=100, help="most rows to print of each result"
        )
        added.add_argument(
            "--log-level",
            choices=("INFO", "WARN", "ERROR"),
            default="ERROR",
            help="of Spark's log",
        )
        if uses_warehouse:
            added.add_argument(
                "--warehouse", required=True, help="the warehouse's folder"
            )
        return added

    command(_profile, uses_warehouse=False).add_argument(
        "source", help="a .csv file or a folder of them"
    )
    load = command(_load)
    load.add_argument("source", help="a .csv file or a folder of them")
    load.add_argument(
        "--mode", type=LoadMode, choices=list(LoadMode), default=LoadMode.APPEND
    )
    load.add_argument(
        "--strict", action="store_true", help="load nothing if any row cannot be loaded"
    )
    ingest = command(_ingest)
    ingest.add_argument("source", help="the folder that files arrive in")
    for each in (load, ingest):
        each.add_argument(
            "--date-format",
            help=f"if not yyyy-MM-dd: a pattern, or '{INFERRED}' to go by each file",
        )
    backfill = command(_backfill)
    backfill.add_argument("tables", help=f"the folder that holds {RAW}")
    backfill.add_argument(
        "--waves",
        type=int,
        default=1,
        help="publish in so many steps; a stop loses one at most",
    )
    command(_report).add_argument("name", help=", ".join(catalog.REPORTS))
    command(_status)
    command(_folders)
    command(_compact)
    sql = command(_sql)
    sql.add_argument("statement")
    run = command(_run, uses_warehouse=False)
    run.add_argument(
        "job",
        choices=sorted(discover_jobs()),
        metavar="job",
        help="one of: %(choices)s",
    )
    run.add_argument(
        "tables", help="a warehouse, or a folder of tables named <table>.parquet"
    )
    run.add_argument("--output", help="where the job publishes its tables")
    for each in (sql, run):
        each.add_argument(
            "--save", help="a new folder to write the whole result to, as Parquet"
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    spark = build_session()
    spark.sparkContext.setLogLevel(options.log_level)
    try:
        for result in options.action(spark, options):
            result.show(options.rows, truncate=False)
    except (WardstarError, AnalysisException) as error:
        print(f"wardstar: {error}", file=sys.stderr)
        return 1
    return 0
