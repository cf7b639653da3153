"""Reports on requests to the two web services and their responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecast_lake.functions.json_paths import census_batches
from forecast_lake.operators.answers import (
    REQUEST_KEY,
    count_listings,
    find_retryable_requests,
)
from forecast_lake.operators.joins import deduplicate_by_key
from forecast_lake.operators.partitions import repartition_if_small
from forecast_lake.operators.payloads import has_readable_status
from forecast_lake.operators.rows import union_by_name
from forecast_lake.operators.timelines import trailing_counts
from forecast_lake.sources.lake import read_table

RATE_WINDOW_SECONDS = 60


def retry_backlog(spark: SparkSession, lake: str) -> DataFrame:
    """List the retryable forecast requests: never sent, lost, throttled or failed with a server error.

    Only the latest attempt is considered, and only for runs that reached the forecast request stage.
    """
    requests = count_listings(read_table(spark, lake, "city_listings"))
    backlog = find_retryable_requests(
        requests, read_table(spark, lake, "forecast_responses")
    )
    return backlog.select(
        *REQUEST_KEY, "reason", "attempts", "last_status", "last_fetched_at"
    )


def request_rate_audit(spark: SparkSession, lake: str) -> DataFrame:
    """Compute the daily peak request count per service over a sliding one-minute window, across all runs.

    Runs share the services' rate limits, so throttling each run is not enough. ``peak_at`` is the time of the first
    request to reach ``peak_load``, and ``throttled`` counts the day's HTTP 429 responses.
    """

    def select_requests(service: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(service).alias("service"), "fetched_at", "status")

    responses = read_table(spark, lake, "forecast_responses").select(
        "response_id", "fetched_at", "status"
    )
    requests = union_by_name(
        [
            select_requests("pages", read_table(spark, lake, "index_pages")),
            select_requests("pages", read_table(spark, lake, "city_pages")),
            select_requests("forecast", responses.distinct()),
        ]
    )
    group_keys = ["service", F.to_date("fetched_at").alias("fetch_date")]
    totals = requests.groupBy(*group_keys).agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("status") == 429).alias("throttled"),
    )
    peaks = (
        trailing_counts(requests, "service", "fetched_at", RATE_WINDOW_SECONDS)
        .groupBy(*group_keys)
        .agg(
            F.max("trailing").alias("peak_load"),
            F.min_by("fetched_at", F.struct(-F.col("trailing"), "fetched_at")).alias(
                "peak_at"
            ),
        )
    )
    return totals.join(peaks, ["service", "fetch_date"])


def payload_key_census(spark: SparkSession, lake: str) -> DataFrame:
    """Count every JSON key path and value type in the payloads per day, to detect schema drift.

    Paths have the form ``list[].weather[].id``. ``occurrences`` counts the values, and ``responses`` counts the
    payloads that contain at least one.
    """
    responses = read_table(spark, lake, "forecast_responses").filter(
        has_readable_status() & F.col("body").isNotNull()
    )
    bodies = repartition_if_small(
        deduplicate_by_key(responses, "response_id").select("run_date", "body")
    )
    partial_counts = bodies.mapInArrow(
        census_batches,
        "run_date date, path string, json_type string, occurrences bigint, responses bigint",
    )
    return partial_counts.groupBy("run_date", "path", "json_type").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("responses").alias("responses")
    )
