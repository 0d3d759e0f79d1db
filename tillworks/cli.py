"""Command-line interface: ``python -m tillworks <command>``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from numbers import Number

from pyspark.sql import DataFrame, SparkSession

from tillworks.errors import LoadError
from tillworks.jobs import Job, all_jobs, jobs_by_area
from tillworks.plans.loading.build import load_from_files
from tillworks.plans.loading.feed_jobs import fetch_live_feed
from tillworks.plans.reports.statements import query_warehouse
from tillworks.session import build_session
from tillworks.streaming.csv_ingest import ingest_order_line_files
from tillworks.streaming.runner import Pace

log = logging.getLogger("tillworks")

_COMMANDS = {
    "load": load_from_files,
    "fetch": fetch_live_feed,
    "ingest": ingest_order_line_files,
    "sql": query_warehouse,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    output_path = options.pop("output", None)
    if command == "list":
        _print_jobs()
        return 0
    job = _COMMANDS.get(command) or all_jobs()[options.pop("job")]
    try:
        job_kwargs = _build_job_kwargs(job, options)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        _write_or_show(job(spark or build_session(), **job_kwargs), output_path)
    except LoadError as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillworks", description="Jobs on an online shop's data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show the jobs that 'run' knows")

    load = subparsers.add_parser(
        "load", help="build the warehouse from CSV files and the live feed"
    )
    load.add_argument("csv_dir", help="folder with the export's CSV files")
    load.add_argument("feed_url", help="address of the paged product feed")
    load.add_argument("target_dir", help="root folder of the warehouse")
    load.add_argument("--database", help="name under which SQL sees the tables")
    load.add_argument(
        "--multiline",
        action=argparse.BooleanOptionalAction,
        help="whether quoted text may hold line breaks, as it may by default",
    )

    sql = subparsers.add_parser("sql", help="answer a reading statement on a warehouse")
    sql.add_argument("root", help="root folder of the warehouse")
    sql.add_argument("statement", help="SQL that names the tables as they are stored")

    fetch = subparsers.add_parser("fetch", help="land the raw pages of the live feed")
    fetch.add_argument("feed_url", help="address of the paged product feed")
    fetch.add_argument(
        "target_dir", help="warehouse whose table feed_pages gets the pages"
    )

    ingest = subparsers.add_parser(
        "ingest", help="load order-line CSV files as they land"
    )
    ingest.add_argument("landing_dir", help="folder in which the files arrive")
    ingest.add_argument(
        "target_dir", help="folder for the tables and the stream's checkpoint"
    )

    run = subparsers.add_parser("run", help="run a job on a data folder or a warehouse")
    run.add_argument("job", choices=all_jobs(), metavar="job")
    run.add_argument(
        "source", help="folder of Parquet tables, or the root of a warehouse"
    )
    run.add_argument("--target-dir", help="where a job that stores tables keeps them")
    run.add_argument(
        "--set",
        action="append",
        metavar="NAME=NUMBER",
        help="change a numeric parameter of the job, such as top=20 or year=2023",
    )

    for subparser in (ingest, run):
        subparser.add_argument(
            "--every",
            dest="pace",
            metavar="INTERVAL",
            type=lambda interval: Pace(interval=interval),
            help="keep a streaming job running, looking for new files this often ('1 minute')",
        )
    for subparser in (load, sql, fetch, ingest, run):
        subparser.add_argument("--output", help="new folder for the result as Parquet")
    return parser


def _build_job_kwargs(job: Job, options: dict) -> dict:
    """Convert the supplied CLI options to keyword arguments, validated against ``job``."""
    parameters = inspect.signature(job).parameters
    kwargs = {name: value for name, value in options.items() if value is not None}
    for override in kwargs.pop("set", []):
        name, _, raw_value = override.partition("=")
        if name not in parameters or not isinstance(parameters[name].default, Number):
            raise ValueError(f"{job.__name__} has no numeric parameter {name}")
        kwargs[name] = type(parameters[name].default)(raw_value)
    if unsupported := sorted(kwargs.keys() - parameters.keys()):
        raise ValueError(f"{job.__name__} takes no {' or '.join(unsupported)}")
    return kwargs


def _print_jobs() -> None:
    for area, jobs in jobs_by_area().items():
        print(area)
        for job in jobs:
            print(
                f"  {job.__name__:30}{inspect.getdoc(job).splitlines()[0].replace('``', '')}"
            )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)
