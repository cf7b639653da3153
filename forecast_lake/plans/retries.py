"""Retry the backlog of failed forecast requests. Restarting a crawl does not retry them."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecast_lake.operators.answers import (
    REQUEST_KEY,
    join_latest_responses,
    deduplicate_responses,
    explode_by_listing,
    retry_reason,
    find_retryable_requests,
)
from forecast_lake.operators.joins import broadcast_if_small
from forecast_lake.operators.numbering import get_next_id
from forecast_lake.operators.payload_shapes import NARROW, WIDE
from forecast_lake.operators.payloads import explode_narrow
from forecast_lake.operators.rows import get_top_n_per_key
from forecast_lake.plans.crawl import (
    ResponseIngestor,
    build_forecast_requests,
    create_replay_service,
)
from forecast_lake.plans.extract import NARROW_COLUMNS
from forecast_lake.plans.steps import StepCheckpoints
from forecast_lake.sinks.tables import write_csv
from forecast_lake.sources.lake import read_table
from forecast_lake.workspace import materialize, new_temp_path, scratch_tables

MAX_RETRY_PASSES = 3


def retry_pending_requests(
    ingestor: ResponseIngestor,
    requests: DataFrame,
    out: str,
    passes: int = MAX_RETRY_PASSES,
    get_replay_responses: Callable[[int], DataFrame] | None = None,
) -> DataFrame:
    """Resend the ``requests`` that are still retryable in each pass, and report on all that were sent.

    ``requests`` has one row per run and city name, with ``run_date`` and ``listings``. Earlier attempts are
    retained. Forecasts from the latest attempts overwrite the CSV files in ``<out>/forecasts``. Each pass
    checkpoints its requests under ``out`` before sending, so restarts are idempotent; use a new ``out`` to retry
    again. ``get_replay_responses`` maps a pass number to the recorded responses for a replay service.
    """
    if passes < 1:
        raise ValueError("there must be at least one pass")
    ingestor.service.require_key()
    table = ingestor.responses(requests.sparkSession)
    steps = StepCheckpoints(requests.sparkSession, f"{out}/work")

    def build_backlog(candidates: DataFrame) -> DataFrame:
        landed = table.read()
        retry_cols = {
            "cnt": F.coalesce("last_cnt", F.lit(WIDE.horizon)),
            "from_id": F.lit(get_next_id(landed, "response_id")),
        }
        pending = find_retryable_requests(
            candidates.select(*REQUEST_KEY, "run_date", "listings"), landed
        ).withColumns(retry_cols)
        return pending.selectExpr(
            *REQUEST_KEY, "run_date", "listings", "reason", "cnt", "bigint(from_id)"
        )

    initial_backlog = pending = steps.once(
        "pass-1", partial(build_backlog, requests)
    ).read()
    for pass_no in range(1, passes + 1):
        pending = steps.once(f"pass-{pass_no}", partial(build_backlog, pending)).read()
        if (request := pending.first()) is None:
            break
        ingestor.forecasts_again(
            pending,
            request.from_id,
            get_replay_responses and get_replay_responses(pass_no),
        )

    attempts = table.read().filter(
        F.col("response_id") >= initial_backlog.agg(F.min("from_id")).first()[0]
    )
    responses = materialize(
        join_latest_responses(initial_backlog, attempts, NARROW), "answers"
    )
    write_csv(
        explode_narrow(explode_by_listing(responses)).select("run_id", *NARROW_COLUMNS),
        f"{out}/forecasts",
    )
    row_count = F.coalesce(F.col("listings") * F.array_size("entries"), F.lit(0))
    state = (
        F.when(retry_reason("status").isNotNull(), "pending")
        .when(row_count > 0, "recovered")
        .otherwise("refused")
    )
    return responses.join(attempts.groupBy(*REQUEST_KEY).count(), REQUEST_KEY).select(
        *REQUEST_KEY,
        F.col("reason").alias("first_reason"),
        F.col("count").cast("int").alias("retries"),
        F.col("status").alias("last_status"),
        row_count.alias("forecast_rows"),
        state.alias("state"),
    )


def resend_failed_requests(
    spark: SparkSession,
    lake: str,
    out: str | None = None,
    passes: int = MAX_RETRY_PASSES,
    requests_per_second: float | None = None,
) -> DataFrame:
    """Retry the listed cities whose first attempt failed, replaying the lake's later attempts as responses.

    This is the dry run of the ``retry`` command. Each retry gets the next recorded response, or the last one if
    none remain. Returns one row per request sent, whose ``state`` is ``recovered``, ``refused`` (a response
    without forecasts) or still ``pending``.
    """
    out = out or new_temp_path(spark, "retries")
    ingestor = ResponseIngestor(
        create_replay_service(spark, requests_per_second), f"{out}/landed"
    )
    responses = read_table(spark, lake, "forecast_responses")
    with scratch_tables(spark) as save_temp:
        ids = responses.select(*REQUEST_KEY, "response_id").distinct()
        ranked_ids = save_temp(
            get_top_n_per_key(ids, REQUEST_KEY, ["response_id"], passes + 1).drop(
                *REQUEST_KEY
            ),
            "attempts",
        )
        recorded = deduplicate_responses(responses).join(
            broadcast_if_small(ranked_ids), "response_id"
        )
        recorded = save_temp(recorded, "recorded", "position")
        first_attempts = recorded.filter("position = 1")
        ingestor.responses(spark).append(
            first_attempts.withColumn("listings", F.lit(None).cast("bigint")),
            "first-attempts",
        )

        replay_df = save_temp(
            recorded.filter(
                (F.col("position") > 1) | retry_reason("status").isNotNull()
            ),
            "replies",
        )
        requests = build_forecast_requests(read_table(spark, lake, "city_listings"))
        return retry_pending_requests(
            ingestor,
            requests,
            out,
            passes,
            lambda n: replay_df.filter(F.col("position") <= n + 1),
        )
