"""Reports on run failures and the pipeline stages that drop cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecast_lake.functions.text import empty_as_null
from forecast_lake.operators import pages
from forecast_lake.operators.answers import REQUEST_KEY, join_latest_responses
from forecast_lake.operators.continents import count_routes, add_first_continent
from forecast_lake.operators.joins import broadcast_if_small, semi_join
from forecast_lake.operators.payload_shapes import NARROW, WIDE
from forecast_lake.operators.payloads import is_accepted
from forecast_lake.plans.daily import FIRST_COUNTRY, THIRTY_COUNTRIES, WITH_CONTINENT
from forecast_lake.plans.extract import join_listing_responses, read_routed_listings
from forecast_lake.plans.scrape import visit_all_countries
from forecast_lake.sources.lake import read_table

FAILURE_MODES = {
    "first1": FIRST_COUNTRY,
    "first30": THIRTY_COUNTRIES,
    "all": WITH_CONTINENT,
}


def run_failure_report(spark: SparkSession, lake: str) -> DataFrame:
    """Report for each run whether the strict and lenient daily loads fail on its pages, and why.

    Returns three rows per run: the modes ``first1`` and ``first30`` are strict and limited to that many countries,
    and ``all`` is lenient. ``outcome`` is ``ok`` or the first error, and ``slug`` identifies the failing city page.
    """
    modes = ", ".join(
        f"struct('{name}' AS mode, {variant.countries or 2**31 - 1} AS kept, {variant.strict} AS strict)"
        for name, variant in FAILURE_MODES.items()
    )
    index = pages.parse_index(read_table(spark, lake, "index_pages")).selectExpr(
        "*", f"inline(array({modes}))"
    )
    # City pages cannot fail a lenient run, so one row per run is enough in that mode.
    countries = pages.select_countries(index, F.col("kept")).filter(
        "strict OR coalesce(country_pos, 0) = 0"
    )
    city_pages = pages.join_city_pages(countries, read_table(spark, lake, "city_pages"))
    failure = F.when(F.col("strict"), pages.first_failure(True)).otherwise(
        pages.first_failure(False)
    )
    return (
        city_pages.groupBy("run_id", "mode", "strict")
        .agg(failure.alias("failure"))
        .selectExpr(
            "run_id",
            "mode",
            "coalesce(failure.problem, 'ok') AS outcome",
            "failure.slug",
        )
    )


def run_funnel(spark: SparkSession, lake: str) -> DataFrame:
    """Count each run's cities at every stage of the wide load: ``listed``, ``routed``, ``answered``, ``accepted``.

    The drop-off between counts shows which stage loses cities. A listed city counts once regardless of its number
    of routes; ``forecast_rows`` is the number of rows the load appends, including duplicates.
    """
    route_counts = count_routes(read_table(spark, lake, "continent_by_name"))
    listings = visit_all_countries(spark, lake).join(route_counts, "country", "left")
    # The outer explode emits a null city, which preserves runs with no listings.
    requests = (
        listings.selectExpr(
            "run_id", "routes", "posexplode_outer(cities.city) AS (city_pos, city)"
        )
        .groupBy(*REQUEST_KEY)
        .agg(
            F.expr("count_if(city_pos = 0) AS countries"),
            F.expr("count(city_pos) AS listed"),
            F.expr("count_if(city_pos IS NOT NULL AND routes > 0) AS routed"),
            F.expr("sum(routes) AS routings"),
        )
    )
    responses = join_latest_responses(
        requests, read_table(spark, lake, "forecast_responses"), WIDE
    )
    return responses.groupBy("run_id").agg(
        F.expr("sum(countries) AS countries"),
        F.expr("sum(listed) AS listed"),
        F.expr("sum(routed) AS routed"),
        F.expr("sum(IF(status < 400, routed, 0)) AS answered"),
        F.expr("sum(IF(verdict = 'ok', routed, 0)) AS accepted"),
        F.expr("coalesce(sum(routings * array_size(entries)), 0) AS forecast_rows"),
    )


def routing_audit(spark: SparkSession, lake: str) -> DataFrame:
    """List the countries whose cities are dropped by routing or routed more than once.

    These are the entries to fix in the country name lookup. ``problem`` is ``no_match`` (no lookup row),
    ``no_route`` (no row with one of the six continents) or ``repeated``.
    """
    countries = (
        read_table(spark, lake, "city_listings")
        .groupBy("country")
        .agg(F.count("*").alias("listings"), F.count_distinct("city").alias("cities"))
    )
    with_routes = countries.join(
        count_routes(read_table(spark, lake, "continent_by_name")), "country", "left"
    )
    return with_routes.filter("NOT routes <=> 1").selectExpr(
        "country",
        "CASE WHEN routes IS NULL THEN 'no_match' WHEN routes = 0 THEN 'no_route' ELSE 'repeated' END AS problem",
        "coalesce(routes, 0) AS routes",
        "listings",
        "cities",
    )


def wrong_country_answers(spark: SparkSession, lake: str) -> DataFrame:
    """Find listed cities that received the forecast for a city of the same name in another country.

    Requests include only the city name, so the service resolves the location. Returns one row per listed country,
    city and ``answered_code`` that differs from the listed country's code.
    """
    country_codes = read_table(spark, lake, "country_stats").select(
        "country", F.col("cca2").alias("expected_code")
    )
    # The collected set for each city name is bounded by the number of countries in the world.
    requests = (
        read_table(spark, lake, "city_listings")
        .filter(F.col("city").isNotNull())
        .join(broadcast_if_small(country_codes), "country")
        .groupBy(*REQUEST_KEY)
        .agg(
            F.collect_set(F.struct("country", "expected_code", "run_date")).alias(
                "listed_in"
            )
        )
    )
    responses = join_latest_responses(
        requests, read_table(spark, lake, "forecast_responses"), NARROW
    )
    return (
        responses.select(
            *REQUEST_KEY,
            empty_as_null("place.country").alias("answered_code"),
            F.inline("listed_in"),
        )
        .filter("answered_code != expected_code")
        .groupBy("country", "city", "answered_code", "expected_code")
        .agg(
            F.count_distinct("run_id").alias("runs"),
            F.max("run_date").alias("last_run_date"),
        )
    )


def continent_conflicts(spark: SparkSession, lake: str) -> DataFrame:
    """Count the forecast rows routed to one continent by country name but stored under another by country code.

    Returns one row per ``route_continent``, payload ``country`` and stored ``continent``. A stored continent that is
    null or ``unknown`` counts as a mismatch.
    """
    # Derive row counts from the array sizes to avoid exploding the entries.
    accepted = (
        join_listing_responses(
            read_routed_listings(spark, lake), lake, WIDE, "route_continent"
        )
        .filter(is_accepted())
        .selectExpr(
            *REQUEST_KEY,
            "route_continent",
            "place.country",
            "listings * size(entries) AS forecast_rows",
        )
    )
    with_continent = add_first_continent(
        accepted, read_table(spark, lake, "continent_by_code")
    )
    return (
        with_continent.withColumns(
            {name: empty_as_null(name) for name in ("city", "country", "continent")}
        )
        .filter("NOT continent <=> route_continent")
        .groupBy("route_continent", "country", "continent")
        .agg(
            F.sum("forecast_rows").alias("forecast_rows"),
            F.count_distinct("city").alias("cities"),
            F.count_distinct("run_id").alias("runs"),
        )
    )


def load_reconciliation(spark: SparkSession, lake: str) -> DataFrame:
    """Reconcile each loaded run against its city list, marking cities as loaded, missing or unlisted.

    Returns one row per run in the history and city on either side. ``loaded_rows`` counts distinct rows and
    ``replayed_rows`` counts their duplicates.
    """
    history = read_table(spark, lake, "forecast_history")
    loaded_counts = (
        history.groupBy(*REQUEST_KEY, "date", "hour")
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_distinct("row_id").alias("loaded_rows"),
        )
        .withColumn("instants", F.lit(1))
    )
    listings = semi_join(read_table(spark, lake, "city_listings"), history, "run_id")
    listing_counts = listings.groupBy(*REQUEST_KEY).agg(F.count("*").alias("listings"))
    count_columns = ("listings", "stored_rows", "loaded_rows", "instants")
    # Union and sum act as a null-safe full outer join, so null cities match too.
    return (
        loaded_counts.unionByName(listing_counts, allowMissingColumns=True)
        .groupBy(*REQUEST_KEY)
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns))
        .selectExpr(
            *REQUEST_KEY,
            "listings",
            "loaded_rows",
            "stored_rows - loaded_rows AS replayed_rows",
            "instants",
            "CASE WHEN loaded_rows = 0 THEN 'missing' WHEN listings = 0 THEN 'unlisted' ELSE 'loaded' END AS state",
        )
    )
