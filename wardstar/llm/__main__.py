"""Command-line interface for corpus jobs: `python -m wardstar.llm JOB INPUT [--save FOLDER]`."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from wardstar.llm import jobs
from wardstar.llm.token_counts import count_tokens
from wardstar.session import build_session
from wardstar.sources.stored_rows import write_rows

REPORTS = (
    jobs.simhash_groups,
    jobs.benchmark_contamination,
    jobs.toxicity_scores,
    jobs.embedding_neighbours,
    jobs.personal_data_spans,
    jobs.repeated_passages,
    jobs.packing_layout,
)
EXPORTS = (jobs.balanced_shards, jobs.token_store_export)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m wardstar.llm", description="Prepare a text corpus on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(job: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--save", help="a new folder to write the whole report to, as Parquet"
        )
        return subparser

    for job in (*REPORTS, *EXPORTS):
        subparser = add_command(job)
        subparser.add_argument(
            "data_dir", metavar="tables", help="the folder that holds documents.parquet"
        )
        if job in EXPORTS:
            subparser.add_argument(
                "--output",
                dest="output_dir",
                required=True,
                help="a new folder for the files",
            )
    subparser = add_command(count_tokens)
    subparser.add_argument("folder", help="a folder of flat token files")
    subparser.add_argument(
        "--end-id", type=int, required=True, help="the id that ends each document"
    )
    subparser.add_argument(
        "--id-type",
        default="<u2",
        help="the numpy type of an id (default: %(default)s)",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    save_dir = options.pop("save")
    spark = build_session()
    report_df = job(spark, **options)
    (write_rows(report_df, save_dir).read(spark) if save_dir else report_df).show()


if __name__ == "__main__":
    main()
