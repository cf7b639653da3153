"""The daily load as separate tasks that a scheduler can run independently.

Each task reads the CSV files that its upstream task wrote under ``source``, and fails if there are none. It
overwrites its own files under ``out``, so every task before the load is idempotent. Every file
includes ``run_id``. There are two pipelines:

    scrape_city_directory   -> extract_task        -> transform_task -> load_task
    scrape_routed_directory -> extract_routed_task -> merge_task     -> load_wide_task or append_history_task
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecast_lake import schemas
from forecast_lake.formats import CSV
from forecast_lake.operators.continents import ROUTES
from forecast_lake.operators.joins import anti_join, lookup_join
from forecast_lake.operators.numbering import add_sequential_ids
from forecast_lake.operators.records import validate_records
from forecast_lake.plans.branches import ROUTED_FORECAST, BranchOutputs
from forecast_lake.plans.extract import extract_narrow
from forecast_lake.plans.history import ForecastHistory
from forecast_lake.plans.load import BASIC_FILES, WIDE_FILES
from forecast_lake.plans.scrape import scrape_city_directory, scrape_routed_runs
from forecast_lake.sinks.loading import load_records
from forecast_lake.sinks.tables import (
    SnapshotTable,
    read_csv,
    open_csv_table,
    write_csv,
)
from forecast_lake.sinks.targets import open_sql_table, open_target
from forecast_lake.sources.csv_files import scan_records
from forecast_lake.sources.lake import read_table
from forecast_lake.workspace import materialize, new_temp_path


def extract_task(spark: SparkSession, lake: str, source: str, out: str) -> DataFrame:
    """Extract and write five forecasts for each row of a scraped city list."""
    return extract_narrow(read_csv(spark, f"{source}/cities"), lake, out)


def transform_task(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Select the seven columns of the basic table from the extracted rows. Values pass through as strings."""
    extracted = read_csv(spark, f"{source}/forecasts", as_text=True)
    return write_csv(
        extracted.select("run_id", *schemas.BASIC_FORECAST.names), f"{out}/forecasts"
    )


def load_task(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Append transformed rows to the relational table, atomically per run, and return the table.

    Records that cause a run to be rejected go to ``<out>/quarantine``, with the run ID as their ``file_id``.
    """
    records = read_csv(spark, f"{source}/forecasts", as_text=True).selectExpr(
        "bigint(run_id) AS file_id",
        "bigint(NULL) AS record_no",
        f"array({', '.join(BASIC_FILES.schema.names)}) AS fields",
        "string(NULL) AS problem",
        *BASIC_FILES.schema.names,
    )
    validated = validate_records(records, BASIC_FILES.schema, BASIC_FILES.patterns)
    target = open_sql_table(spark, out, BASIC_FILES.schema)
    load_records(validated, target, f"{out}/quarantine", BASIC_FILES.on_error)
    return target.read()


def extract_routed_task(
    spark: SparkSession, lake: str, source: str, out: str, continent: str | None = None
) -> DataFrame:
    """Extract and write the wide forecasts for a routed city list, for all six branches or one ``continent``."""
    branches = BranchOutputs(spark, out)
    continents = [continent] if continent else ROUTES
    branches.run(lake, source, continents)
    return branches.forecasts.read(continents)


def merge_task(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Union the per-continent extracts. Fails unless all six branches have finished the same city list."""
    rows, city_list = BranchOutputs(spark, source).merged()
    merged = SnapshotTable(spark, f"{out}/forecasts", ROUTED_FORECAST, file_format=CSV)
    merged.replace(rows, notes={"list": city_list})
    return merged.read()


def load_wide_task(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Bulk-load the merged files in one commit, and return the table. Each saved city list is loaded at most once."""
    merged = open_csv_table(spark, f"{source}/forecasts")
    target = open_target(spark, out, ROUTED_FORECAST)
    records = scan_records(spark, merged.paths(), ROUTED_FORECAST)
    load_records(
        records,
        target,
        f"{out}/quarantine",
        WIDE_FILES.on_error,
        merged.current().notes["list"],
    )
    return target.read()


def append_history_task(
    spark: SparkSession, lake: str, source: str, out: str
) -> DataFrame:
    """Append the merged runs not yet in the history under ``out``, in one commit, and return the history.

    Each new row gets a ``row_id`` greater than all existing ones and a UTC load timestamp. ``out`` then serves
    as a lake for the reports and models, and the affected dates of ``<out>/summary`` are refreshed.
    """
    merged = read_csv(spark, f"{source}/forecasts")
    history = ForecastHistory(spark, out)
    run_dates = read_table(spark, lake, "index_pages").select(*schemas.RUN.names)
    new_rows = add_sequential_ids(
        anti_join(merged, history.runs(), "run_id"), "row_id", history.next_row_id()
    )
    if not new_rows.isEmpty():
        loaded_at = F.lit(
            f"{dt.datetime.now(dt.timezone.utc):%Y-%m-%d %H:%M:%S.%f}"
        ).cast("timestamp_ntz")
        with_run_date = lookup_join(new_rows, run_dates, ["run_id"], spread_by="row_id")
        history.append(
            with_run_date.withColumns(
                {"loaded_at": loaded_at, "date": F.col("date").cast("date")}
            )
        )
    history.refresh_summary()
    return history.table.read()


def load_new_runs(
    spark: SparkSession, lake: str, out: str, day: dt.date | None = None
) -> DataFrame:
    """Run the wide pipeline for the lake's runs not yet in the history under ``out``, optionally for one ``day``.

    Each invocation uses its own working directory under ``<out>/work``, where its rejects are retained.
    """
    runs = read_table(spark, lake, "index_pages").filter(
        F.lit(day is None) | (F.col("run_date") == day)
    )
    runs = materialize(
        anti_join(runs.select("run_id"), ForecastHistory(spark, out).runs(), "run_id"),
        "new-runs",
    )
    work_dir = f"{out}/work/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    scrape_routed_runs(spark, lake, f"{work_dir}/scrape", runs)
    extract_routed_task(spark, lake, f"{work_dir}/scrape", f"{work_dir}/extract")
    merge_task(spark, f"{work_dir}/extract", f"{work_dir}/merge")
    return append_history_task(spark, lake, f"{work_dir}/merge", out)


def chain_tasks_by_files(
    spark: SparkSession, lake: str, out: str | None = None
) -> DataFrame:
    """Run scrape, extract, transform and load in sequence, passing data between tasks as CSV files.

    All countries are included and bad pages are skipped. A run loads nothing if one of its city names is too long
    for the table. Each task writes its files and rejects to a directory under ``out``. Returns the table.
    """
    out = out or new_temp_path(spark, "tasks")
    scrape_city_directory(spark, lake, f"{out}/scrape")
    extract_task(spark, lake, f"{out}/scrape", f"{out}/extract")
    transform_task(spark, f"{out}/extract", f"{out}/transform")
    return load_task(spark, f"{out}/transform", f"{out}/load")


def extend_history(spark: SparkSession, lake: str, out: str | None = None) -> DataFrame:
    """Append the landed runs to a copy of the lake's history, and refresh its daily summary.

    The earliest day's runs are loaded first, followed by the rest. The history is append-only and each run
    is loaded once, so calling this again with the same ``out`` adds only newly landed runs. Returns
    the history.
    """
    out = out or new_temp_path(spark, "history")
    history = ForecastHistory(spark, out)
    if not history.table.has_batch("stored"):
        history.append(read_table(spark, lake, "forecast_history"), "stored")
        load_new_runs(
            spark,
            lake,
            out,
            read_table(spark, lake, "index_pages").agg(F.min("run_date")).first()[0],
        )
    return load_new_runs(spark, lake, out)
