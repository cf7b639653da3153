"""Join listed cities to the forecast responses from the same run.

The API is queried by city name only, so same-name cities and duplicate listings share one response, and each
gets a copy of its rows. Listings are counted per name first, so a response is parsed and joined once
and its rows are replicated only in the final step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecast_lake.operators.joins import join_landed, semi_join
from forecast_lake.operators.partitions import repartition_if_small
from forecast_lake.operators.payload_shapes import PayloadSchema
from forecast_lake.operators.payloads import (
    get_validation_columns,
    is_accepted,
    validate_responses,
)
from forecast_lake.operators.rejects import to_rejects
from forecast_lake.operators.rows import get_latest_per_key, repeat_rows

REQUEST_KEY = ["run_id", "city"]


def parse_responses(responses: DataFrame, schema: PayloadSchema) -> DataFrame:
    """Validate responses on read and drop the raw bodies, which are ten times the size of the parsed data."""
    return validate_responses(repartition_if_small(responses), schema).drop("body")


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Return one row per ``response_id``.

    Duplicates are dropped both before and after the shuffle, so a heavily duplicated response causes no skew.
    """
    return responses.dropDuplicates(["response_id"])


def count_listings(cities: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate a city list into distinct requests, each with its ``listings`` count."""
    named_cities = cities.filter(F.col("city").isNotNull())
    return named_cities.groupBy(*REQUEST_KEY, *extra_keys).agg(
        F.count("*").alias("listings")
    )


def join_latest_responses(
    requests: DataFrame, responses: DataFrame, schema: PayloadSchema
) -> DataFrame:
    """Join each request to its latest response and validation result, even if only an earlier attempt succeeded.

    Requests with no response get the verdict ``absent``.
    """
    attempts = parse_responses(
        responses.select(
            *REQUEST_KEY, "response_id", *get_validation_columns(responses)
        ),
        schema,
    )
    latest_attempts = get_latest_per_key(attempts, REQUEST_KEY, ["response_id"])
    return join_landed(requests, latest_attempts, REQUEST_KEY).fillna(
        {"verdict": "absent"}
    )


def explode_by_listing(responses: DataFrame) -> DataFrame:
    """Replicate each accepted response in a materialized table once per listing."""
    return repeat_rows(responses.filter(is_accepted()), "listings")


def get_rejected_responses(validated: DataFrame) -> DataFrame:
    """Return reject records for responses that failed validation, with the verdict as the reason."""
    return to_rejects(
        validated.filter(~is_accepted()), "response", "city", "response_id", "verdict"
    )


def retry_reason(status_col: str) -> Column:
    """Map an HTTP status to a retry reason: ``transport``, ``throttled`` or ``server``, or null if not retryable."""
    return F.expr(f"""CASE WHEN {status_col} IS NULL THEN 'transport'
                 WHEN {status_col} = 429 THEN 'throttled'
                 WHEN {status_col} >= 500 THEN 'server' END""")


def find_retryable_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return requests to retry, with ``reason`` set to ``never`` (not sent) or the last attempt's :func:`retry_reason`.

    Only runs with at least one response are considered. Also adds the ``attempts`` count and the last
    attempt's status, fetch time and requested entry count.
    """
    last_attempt_aggs = (
        F.max_by(name, "response_id").alias(f"last_{name}")
        for name in ("status", "fetched_at", "cnt")
    )
    attempts = responses.groupBy(*REQUEST_KEY).agg(
        F.count_distinct("response_id").alias("attempts"), *last_attempt_aggs
    )
    reason = F.when(F.col("attempts") == 0, "never").otherwise(
        retry_reason("last_status")
    )
    with_attempts = (
        semi_join(requests, responses, "run_id")
        .join(attempts, REQUEST_KEY, "left")
        .fillna({"attempts": 0})
    )
    return with_attempts.withColumn("reason", reason).dropna(subset="reason")
