"""Command-line interface: ``python -m feira list`` and ``python -m feira run JOB --data DIR``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from feira.jobs import JOBS_BY_CATEGORY, JOBS, Job
from feira.plans.marts.catalogue import sort_for_report
from feira.session import build_session
from feira.sources.folders import resolve_work_folder
from feira.sources.shop import CatalogShop

# Spark's CSV writer would otherwise trim values and escape quotes with a backslash.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def main(argv: Sequence[str] | None = None) -> None:
    """List the available jobs or run one."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_jobs()
    elif args.job not in JOBS:
        parser.error(f"there is no job {args.job!r}; 'list' shows them all")
    elif (
        unknown_options := dict(args.option).keys()
        - _get_job_options(JOBS[args.job]).keys()
    ):
        parser.error(f"{args.job} has no option {', '.join(sorted(unknown_options))}")
    else:
        _run_job(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "feira", description="Marketplace analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser(
        "list", help="show every job, what it is for, and its options"
    )
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job")
    source_group = run_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data", help="folder with the tables as <table>.parquet"
    )
    source_group.add_argument(
        "--namespace", help="namespace of a Spark catalog that has the tables"
    )
    run_parser.add_argument(
        "--version", help="name for the state of catalog tables that are not files"
    )
    run_parser.add_argument(
        "--work", help="folder for stored results; give it again to resume"
    )
    run_parser.add_argument(
        "--option", type=_parse_option, action="append", default=[], metavar="NAME=JSON"
    )
    run_parser.add_argument(
        "--output", help="new folder to write the result to, instead of showing it"
    )
    run_parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    run_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    run_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    return parser


def _parse_option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    return name, json.loads(value)


def _get_job_options(job: Job) -> dict[str, object]:
    """Return a job's keyword-only parameters and their defaults."""
    return job.__kwdefaults__ or {}


def _list_jobs() -> None:
    for category, jobs in JOBS_BY_CATEGORY.items():
        print(f"{category}:")
        for name, job in jobs.items():
            print(f"  {name:34} {inspect.getdoc(job).splitlines()[0]}")
            for option, default in _get_job_options(job).items():
                print(
                    f"      --option {option}={json.dumps(default, separators=(',', ':'))}"
                )


def _run_job(args: argparse.Namespace) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("feira").setLevel(logging.INFO)
    spark = build_session(args.master)
    job = JOBS[args.job]
    options = dict(args.option)
    if "work_dir" in inspect.signature(job).parameters:
        options["work_dir"] = resolve_work_folder(spark, args.work).path
        print(f"Work folder: {options['work_dir']}")
    source = args.data or CatalogShop(spark, args.namespace, version=args.version)
    result_df = sort_for_report(args.job, job(spark, source, **options))
    if args.output is None:
        result_df.show(args.rows, truncate=40)
    elif args.format == "csv":
        result_df.write.csv(args.output, **_CSV_OPTIONS)
    else:
        result_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
