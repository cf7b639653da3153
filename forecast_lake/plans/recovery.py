"""Recovery scenarios: use a lake's own data to show how the daily load handles crashes and outages."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecast_lake.operators.answers import REQUEST_KEY
from forecast_lake.operators.joins import anti_join, semi_join
from forecast_lake.plans.branches import BranchOutputs
from forecast_lake.plans.daily import (
    ALL_COLUMNS,
    WITH_CONTINENT,
    DailyLoad,
    LandedResponses,
    Lookups,
    load_lake,
)
from forecast_lake.plans.scrape import scrape_routed_directory
from forecast_lake.plans.tasks import extract_routed_task, load_wide_task, merge_task
from forecast_lake.sources.lake import LandedTable, read_table, set_origin
from forecast_lake.workspace import new_temp_path


class SimulatedCrash(BaseException):
    """Simulates a killed process: the job ends without running error handlers or cleanup."""


def stop_after(last_step: str) -> Callable[[str], None]:
    """Return an ``on_step`` listener that crashes the daily load once ``last_step`` has finished."""

    def listener(step: str) -> None:
        if step == last_step:
            raise SimulatedCrash(step)

    return listener


def daily_load_resume(
    spark: SparkSession, lake: str, out: str | None = None
) -> DataFrame:
    """Interrupt and restart the wide load, then report each run's state and row count in the table.

    The job crashes after checkpointing its city list and again midway through the load. The third
    attempt completes it, and the fourth is a no-op.
    """
    out = out or new_temp_path(spark, "daily-load")
    lookups = Lookups.from_lake(spark, lake, ALL_COLUMNS)
    landed = LandedResponses.from_lake(spark, lake)
    create_job = partial(
        DailyLoad, spark, ALL_COLUMNS.keeping("run_id"), out, lookups, batch="all-runs"
    )
    for step in ("cities", "write"):
        with suppress(SimulatedCrash):
            create_job(on_step=stop_after(step)).run(landed)
    create_job().run(landed)
    final_job = create_job()
    final_job.run(landed)
    return final_job.run_states(landed)


def daily_load_no_catchup(
    spark: SparkSession, lake: str, out: str | None = None
) -> DataFrame:
    """Simulate an outage by loading the lake's first and last days, without backfilling the days between.

    Forecasts are stale once their day has passed, so a scheduler runs the job for the current day only.
    Returns the table, where each row keeps the ``run_date`` it was loaded for.
    """
    out = out or new_temp_path(spark, "daily-load")
    variant = WITH_CONTINENT.keeping("run_date")
    date_bounds = (
        read_table(spark, lake, "index_pages")
        .agg(F.min("run_date"), F.max("run_date"))
        .first()
    )
    for day in sorted({day for day in date_bounds if day}):
        load_lake(spark, lake, variant, out, day)
    return variant.open_table(spark, out, variant.schema).read()


def retry_continent_branch(
    spark: SparkSession, lake: str, out: str | None = None, failing: str = "Asia"
) -> DataFrame:
    """Run the wide job as six branches, fail one, retry only that branch, then merge and load.

    Only each request's first attempt has landed when the branches start; the rest land before the retry. The
    ``failing`` continent therefore uses the latest attempts and the others use the first. Each task writes its
    files and rejects to a folder under ``out``. Returns the table, with ``run_id`` and ``route_continent``.
    """

    def fail_before_commit(_: DataFrame) -> None:
        raise InterruptedError("stopped between writing and committing")

    out = out or new_temp_path(spark, "branches")
    landed_dir, scrape_dir, extract_dir, merge_dir = (
        f"{out}/{name}" for name in ("landed", "scrape", "extract", "merge")
    )
    scrape_routed_directory(spark, lake, scrape_dir)
    set_origin(spark, landed_dir, lake)
    table = LandedTable.of(spark, landed_dir, "forecast_responses")
    responses = read_table(spark, lake, "forecast_responses")
    first_attempts = responses.groupBy(*REQUEST_KEY).agg(
        F.min("response_id").alias("response_id")
    )

    table.append(semi_join(responses, first_attempts, "response_id"), "first-attempts")
    failed = BranchOutputs(spark, extract_dir).run_apart(
        landed_dir, scrape_dir, {failing: fail_before_commit}
    )
    table.append(anti_join(responses, first_attempts, "response_id"), "later-attempts")
    if failing in failed:
        extract_routed_task(spark, landed_dir, scrape_dir, extract_dir, failing)
    merge_task(spark, extract_dir, merge_dir)
    return load_wide_task(spark, merge_dir, f"{out}/load")
