"""Standalone extraction task: flatten landed responses into forecast rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecast_lake.operators.answers import (
    REQUEST_KEY,
    join_latest_responses,
    count_listings,
    deduplicate_responses,
    explode_by_listing,
    parse_responses,
    get_rejected_responses,
)
from forecast_lake.operators.continents import (
    join_continent_by_name,
    route_by_continent,
)
from forecast_lake.operators.joins import prefilter_by_keys
from forecast_lake.operators.partitions import repartition_if_small
from forecast_lake.operators.payload_shapes import (
    LENIENT_WIDE,
    NARROW,
    WIDE,
    PayloadSchema,
)
from forecast_lake.operators.payloads import (
    format_date_column,
    is_accepted,
    has_readable_status,
    explode_narrow,
    validate_responses,
    explode_wide,
)
from forecast_lake.schemas import BASIC_FORECAST, WIDE_FORECAST
from forecast_lake.sinks.tables import publish, write_csv
from forecast_lake.sources.lake import read_table
from forecast_lake.workspace import materialize, new_temp_path

NARROW_COLUMNS = [*BASIC_FORECAST.names, "latitude", "longitude", "country"]


def _get_distinct_accepted_responses(
    spark: SparkSession, lake: str, schema: PayloadSchema
) -> DataFrame:
    responses = read_table(spark, lake, "forecast_responses").filter(
        has_readable_status()
    )
    return deduplicate_responses(
        parse_responses(responses, schema).filter(is_accepted())
    )


def flatten_narrow(spark: SparkSession, lake: str) -> DataFrame:
    """Flatten the first five entries of every valid response to ten columns.

    Returns one row per ``response_id`` and entry ``pos``. All attempts are included, with duplicates removed.
    ``city`` is the requested name and ``country`` is the code returned by the service.
    """
    rows = explode_narrow(_get_distinct_accepted_responses(spark, lake, NARROW))
    return rows.select("response_id", "pos", *NARROW_COLUMNS)


def flatten_wide(spark: SparkSession, lake: str) -> DataFrame:
    """Flatten the first 40 entries of every valid response to 28 columns.

    Returns one row per ``response_id`` and entry ``pos``. ``continent`` comes from the first lookup row matching
    the payload's country code, and defaults to ``unknown``.
    """
    validated = _get_distinct_accepted_responses(spark, lake, WIDE)
    rows = format_date_column(
        explode_wide(validated, read_table(spark, lake, "continent_by_code"))
    )
    return rows.select("response_id", "pos", *WIDE_FORECAST.names)


def salvage_wide_rejects(spark: SparkSession, lake: str) -> DataFrame:
    """Recover responses that the wide load rejects only because an optional measure is missing.

    Returns all their entries in the wide schema. ``patched`` flags entries where a missing gust, visibility or
    pressure level was set to null.
    """
    validated = _get_distinct_accepted_responses(spark, lake, LENIENT_WIDE)
    recovered = validated.filter(F.array_contains("entries.patched", True))
    rows = format_date_column(
        explode_wide(recovered, read_table(spark, lake, "continent_by_code"))
    )
    return rows.select("response_id", "pos", *WIDE_FORECAST.names, "patched")


def payload_validation(
    spark: SparkSession, lake: str, out: str | None = None
) -> DataFrame:
    """Validate every response against the narrow and wide schemas, and quarantine rejects with their body.

    Returns two rows per response, one per ``shape``, with the ``verdict`` and the number of ``entries`` that
    flattening produces.
    """
    out = out or new_temp_path(spark, "validation")
    responses = read_table(spark, lake, "forecast_responses")
    source_cols = ["response_id", "run_id", "city", "status"]
    payload_cols = (
        {"stored": F.col("payload")} if "payload" in responses.columns else {}
    )
    wide_results = validate_responses(
        repartition_if_small(responses).withColumns(payload_cols), WIDE
    ).selectExpr(
        *source_cols,
        *(f"IF(verdict = 'ok', NULL, {name}) AS payload" for name in payload_cols),
        "IF(verdict = 'ok', NULL, body) AS body",
        "struct('wide' AS shape, verdict, coalesce(array_size(entries), 0) AS entries) AS wide",
    )
    # Passing wide validation implies passing narrow validation, so only wide rejects are parsed again.
    narrow_expr = f"""struct(
        'narrow' AS shape,
        IF(wide.verdict = 'ok', 'ok', verdict) AS verdict,
        coalesce(array_size(entries), least(wide.entries, {NARROW.horizon})) AS entries) AS narrow"""
    results = validate_responses(wide_results, NARROW).selectExpr(
        *source_cols, narrow_expr, "wide", "body"
    )
    results = materialize(deduplicate_responses(results), "verdicts")
    verdicts = results.selectExpr(*source_cols, "inline(array(narrow, wide))", "body")
    publish(
        verdicts.filter(F.col("verdict") != "ok").drop("entries"), f"{out}/quarantine"
    )
    return verdicts.select("response_id", "shape", "verdict", "entries")


def read_routed_listings(spark: SparkSession, lake: str) -> DataFrame:
    """Read the city listings, with one row per listing and ``route_continent`` of its country."""
    listings = read_table(spark, lake, "city_listings")
    return route_by_continent(
        join_continent_by_name(listings, read_table(spark, lake, "continent_by_name"))
    )


def join_listing_responses(
    cities: DataFrame, lake: str, schema: PayloadSchema, *extra_keys: str
) -> DataFrame:
    """Join the requests for ``cities`` to their latest responses. Responses to other requests are not parsed."""
    responses = prefilter_by_keys(
        read_table(cities.sparkSession, lake, "forecast_responses"), cities, REQUEST_KEY
    )
    return join_latest_responses(count_listings(cities, *extra_keys), responses, schema)


def extract_narrow(cities: DataFrame, lake: str, out: str) -> DataFrame:
    """Overwrite the CSV files in ``<out>/forecasts`` with five forecasts per city listing, and read them back."""
    rows = explode_narrow(
        _accepted_per_listing(join_listing_responses(cities, lake, NARROW), out)
    )
    return write_csv(rows.select("run_id", *NARROW_COLUMNS), f"{out}/forecasts")


def extract_wide(routed_listings: DataFrame, lake: str, out: str) -> DataFrame:
    """Like :func:`extract_narrow`, but write the 28 wide columns, partitioned by ``route_continent``."""
    by_code = read_table(routed_listings.sparkSession, lake, "continent_by_code")
    accepted = _accepted_per_listing(
        join_listing_responses(routed_listings, lake, WIDE, "route_continent"), out
    )
    rows = format_date_column(explode_wide(accepted, by_code)).select(
        "run_id", "route_continent", *WIDE_FORECAST.names
    )
    return write_csv(rows, f"{out}/forecasts", partition_by="route_continent")


def _accepted_per_listing(responses: DataFrame, out: str) -> DataFrame:
    responses = materialize(responses, "answers")
    publish(get_rejected_responses(responses).distinct(), f"{out}/rejects")
    return explode_by_listing(responses)


def extract_city_forecasts(
    spark: SparkSession, lake: str, out: str | None = None
) -> DataFrame:
    """Write five forecasts per city listing as CSV.

    Each listing uses the latest response for its run and city name, so cities sharing a name get the same rows.
    Responses that produce no rows go to ``<out>/rejects``. Returns the rows read back from the CSV files.
    """
    return extract_narrow(
        read_table(spark, lake, "city_listings"),
        lake,
        out or new_temp_path(spark, "extract"),
    )


def extract_by_continent(
    spark: SparkSession, lake: str, out: str | None = None
) -> DataFrame:
    """Route the city listings to the six continents and write each continent's wide forecasts as CSV.

    Listings are extracted once per route, and unrouted ones are dropped. ``route_continent`` comes from the country
    name and ``continent`` from the payload's country code. Returns the rows read back from the CSV files.
    """
    return extract_wide(
        read_routed_listings(spark, lake), lake, out or new_temp_path(spark, "extract")
    )
