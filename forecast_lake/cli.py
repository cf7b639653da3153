"""Command-line interface: ``python -m forecast_lake <command>``."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
import os
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame

from forecast_lake import schemas
from forecast_lake.jobs import JOBS
from forecast_lake.operators.continents import ROUTES
from forecast_lake.plans import daily, load, retries, scrape, tasks
from forecast_lake.plans.crawl import ResponseIngestor, crawl_and_load
from forecast_lake.session import get_session
from forecast_lake.sinks.loading import load_records
from forecast_lake.sinks.tables import publish
from forecast_lake.sinks.targets import open_target
from forecast_lake.sources.csv_files import scan_lookup
from forecast_lake.sources.lake import StorageOptions, read_table
from forecast_lake.sources.services import Service
from forecast_lake.sources.transports import HttpTransport
from forecast_lake.streaming import appends, barrier, forecasts, monitors
from forecast_lake.workspace import tidily

# Read the API key from the environment, because arguments show up in process lists and logs.
KEY_VARIABLE = "FORECAST_SERVICE_KEY"

VARIANTS = {
    "first-country": daily.FIRST_COUNTRY,
    "thirty-countries": daily.THIRTY_COUNTRIES,
    "continent": daily.WITH_CONTINENT,
    "wide": daily.ALL_COLUMNS,
}
LAYOUTS = {
    layout.name: layout
    for layout in (load.BASIC_FILES, load.CONTINENT_FILES, load.WIDE_FILES)
}
TASKS = {
    "scrape": scrape.scrape_city_directory,
    "extract": tasks.extract_task,
    "transform": tasks.transform_task,
    "load": tasks.load_task,
    "scrape-routed": scrape.scrape_routed_directory,
    "extract-routed": tasks.extract_routed_task,
    "merge": tasks.merge_task,
    "load-wide": tasks.load_wide_task,
    "append-history": tasks.append_history_task,
}
STREAMS = {
    "responses": appends.ResponseAppender,
    "staged-files": appends.StagedFileLoader,
    "branch-barrier": barrier.BranchBarrier,
    "current-forecast": forecasts.CurrentForecast,
    "revision-alerts": forecasts.RevisionAlerts,
    "request-health": monitors.RequestHealthMonitor,
    "listing-answers": monitors.ListingResponseMatcher,
}


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("forecast_lake").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    with nullcontext() if args.command is list_jobs else tidily(get_session()):
        args.command(args)


def list_jobs(args: argparse.Namespace) -> None:
    """List the jobs available to the run command."""
    for name, job in JOBS.items():
        print(f"{name:32} {job.__doc__.splitlines()[0]}")


def run_job(args: argparse.Namespace) -> None:
    """Run one job on a lake and show its result."""
    job = JOBS[args.job]
    if args.out and "out" not in inspect.signature(job).parameters:
        raise SystemExit(f"{args.job} keeps no tables; use --save to store its result")
    result = job(get_session(), args.lake, **({"out": args.out} if args.out else {}))
    if args.save:
        result = publish(result, args.save)
    result.show(args.rows)


def load_day(args: argparse.Namespace) -> None:
    """Load one day's ingested runs. This is the scheduler entry point and is safe to retry."""
    result = daily.load_lake(
        get_session(),
        args.lake,
        VARIANTS[args.variant],
        args.out,
        args.day,
        args.fail_fast,
    )
    _show_reject_counts(result.rejects)


def crawl_day(args: argparse.Namespace) -> None:
    """Fetch one run's pages and forecasts from both services, store the responses in the lake and load them."""
    page_service = Service(HttpTransport(args.pages_url), args.page_rate)
    forecast_service = _create_forecast_service(args)
    spark = get_session()
    variant = VARIANTS[args.variant]
    lookups = daily.Lookups(
        args.by_code and scan_lookup(spark, args.by_code, schemas.CONTINENT_BY_CODE),
        args.by_name and scan_lookup(spark, args.by_name, schemas.CONTINENT_BY_NAME),
    )
    run_id = int(f"{args.day:%Y%m%d}") if args.run_id is None else args.run_id
    job = daily.DailyLoad(spark, variant, args.out, lookups, batch=f"run-{run_id}")
    runs = spark.createDataFrame([(run_id, args.day)], schemas.RUN)
    storage_options = StorageOptions(parsed=True, buckets=args.buckets)
    ingestors = (
        ResponseIngestor(service, args.lake, storage_options)
        for service in (page_service, forecast_service)
    )
    try:
        _show_reject_counts(crawl_and_load(job, runs, *ingestors, fail_fast=True))
    except daily.RunFailedError as error:
        raise SystemExit(
            f"{error}; its answers have landed, so give a new --run-id to ask again"
        ) from error


def retry_requests(args: argparse.Namespace) -> None:
    """Retry a crawl's failed forecast requests and save the recovered forecasts."""
    ingestor = ResponseIngestor(_create_forecast_service(args), args.lake)
    requests = (
        ingestor.responses(get_session())
        .read()
        .select("run_id", "city", "run_date", "listings")
        .distinct()
    )
    retries.retry_pending_requests(ingestor, requests, args.out, args.passes).groupBy(
        "state"
    ).count().show()


def run_task(args: argparse.Namespace) -> None:
    """Run one task on the CSV output of its upstream task."""
    task = TASKS[args.task]
    task_kwargs = {
        name: getattr(args, name)
        for name in list(inspect.signature(task).parameters)[1:]
    }
    if missing_options := [
        f"--{name}"
        for name, value in task_kwargs.items()
        if value is None and name != "continent"
    ]:
        raise SystemExit(f"{args.task} needs {' and '.join(missing_options)}")
    if args.continent and "continent" not in task_kwargs:
        raise SystemExit(f"{args.task} has no branches")
    task(get_session(), **task_kwargs)


def load_files(args: argparse.Namespace) -> None:
    """Load CSV files from a directory in a single commit and quarantine invalid records."""
    spark = get_session()
    layout = LAYOUTS[args.layout]
    records = layout.scan(spark, args.files)
    target = open_target(spark, args.out, layout.schema)
    load_records(records, target, f"{args.out}/quarantine", layout.on_error, args.batch)


def follow_stream(args: argparse.Namespace) -> None:
    """Process files that arrived since the last run, either once or continuously."""
    spark = get_session()
    job_type = STREAMS[args.stream]
    lookups = (
        [read_table(spark, args.lake, "continent_by_code")]
        if job_type is appends.ResponseAppender
        else []
    )
    job = job_type(spark, args.out, *lookups)
    if args.every:
        job.start(args.lake, args.every, args.per_batch).awaitTermination()
    else:
        job.catch_up(args.lake, args.per_batch)


def _create_forecast_service(args: argparse.Namespace) -> Service:
    if not os.environ.get(KEY_VARIABLE):
        raise SystemExit(f"set {KEY_VARIABLE} to the key of the forecast service")
    return Service(
        HttpTransport(args.forecast_url),
        args.forecast_rate,
        args.senders,
        os.environ[KEY_VARIABLE],
    )


def _show_reject_counts(rejects: DataFrame) -> None:
    rejects.groupBy("scope", "reason").count().orderBy("scope", "reason").show(
        truncate=False
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="forecast-lake", description="City weather forecasts on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(command=handler)
        return command_parser

    add_command("list", list_jobs)
    run_parser = add_command("run", run_job)
    daily_parser = add_command("daily", load_day)
    crawl_parser = add_command("crawl", crawl_day)
    retry_parser = add_command("retry", retry_requests)
    task_parser = add_command("task", run_task)
    load_parser = add_command("load", load_files)
    stream_parser = add_command("stream", follow_stream)

    for subparser in (
        run_parser,
        daily_parser,
        crawl_parser,
        retry_parser,
        task_parser,
        stream_parser,
    ):
        subparser.add_argument(
            "--lake",
            required=subparser is not task_parser,
            help="folder of the landed tables",
        )
    for subparser in (
        run_parser,
        daily_parser,
        crawl_parser,
        retry_parser,
        task_parser,
        load_parser,
        stream_parser,
    ):
        subparser.add_argument(
            "--out",
            required=subparser is not run_parser,
            help="folder for what the command writes",
        )
    for subparser in (daily_parser, crawl_parser):
        today = dt.datetime.now(dt.timezone.utc).date()
        subparser.add_argument("--variant", choices=VARIANTS, default="wide")
        subparser.add_argument(
            "--day",
            type=dt.date.fromisoformat,
            default=today,
            help="default: today, in UTC",
        )
    for subparser in (crawl_parser, retry_parser):
        subparser.add_argument(
            "--forecast-url", required=True, help="base URL of the forecast service"
        )
        subparser.add_argument(
            "--forecast-rate",
            type=float,
            default=1,
            help="forecast requests per second",
        )
        subparser.add_argument(
            "--senders", type=int, default=6, help="tasks that share the forecast rate"
        )

    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "--save", help="folder of a table to replace with the result"
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )

    daily_parser.add_argument(
        "--fail-fast", action="store_true", help="load nothing if any run failed"
    )

    crawl_parser.add_argument(
        "--pages-url", required=True, help="base URL of the page service"
    )
    crawl_parser.add_argument(
        "--page-rate", type=float, default=0.5, help="page requests per second"
    )
    crawl_parser.add_argument(
        "--by-code", help="CSV file with the columns cca2 and continent"
    )
    crawl_parser.add_argument(
        "--by-name", help="CSV file with the columns country and continent"
    )
    crawl_parser.add_argument(
        "--run-id", type=int, help="default: the day as yyyymmdd; a new id asks again"
    )
    crawl_parser.add_argument(
        "--buckets",
        type=int,
        help="bucket new tables of pages and responses by request",
    )

    retry_parser.add_argument(
        "--passes",
        type=int,
        default=retries.MAX_RETRY_PASSES,
        help="how often a request may be sent again",
    )

    task_parser.add_argument("task", choices=TASKS)
    task_parser.add_argument("--source", help="the --out of the task before")
    task_parser.add_argument(
        "--continent", choices=ROUTES, help="run only this branch of extract-routed"
    )

    load_parser.add_argument("layout", choices=LAYOUTS)
    load_parser.add_argument("files", help="a CSV file, folder or glob")
    load_parser.add_argument(
        "--batch", help="a name under which the load happens at most once"
    )

    stream_parser.add_argument("stream", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help="keep running with this interval, such as '1 minute'"
    )
    stream_parser.add_argument(
        "--per-batch",
        type=int,
        help="the most commits, or plain files, in one micro-batch",
    )
    return parser
