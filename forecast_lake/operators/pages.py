"""Parse landed HTML pages into lists of countries and cities.

Errors are recorded in a ``problem`` column rather than raised, so one bad run never stops the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecast_lake.functions.html_tables import table_rows
from forecast_lake.functions.text import slugify
from forecast_lake.operators.joins import anti_join, join_landed
from forecast_lake.operators.partitions import repartition_if_small
from forecast_lake.operators.rejects import to_rejects
from forecast_lake.operators.rows import with_pushdown_barrier, get_latest_per_key

# CSS class of the countries table on the index page.
INDEX_TABLE_CLASS = "wpr-table"

PAGE_KEY = ["run_id", "slug"]

# Errors that fail any run, and errors that fail a run only in strict mode.
INDEX_ERRORS = ("index_status", "index_broken")
STRICT_ERRORS = ("page_transport", "page_broken")


def _body_if_ok() -> Column:
    return F.when(F.col("status") == 200, F.col("body"))


def parse_index(index_pages: DataFrame) -> DataFrame:
    """Extract each run's ``countries`` from its index, in page order. A row without a cell yields a null name."""
    rows = table_rows(_body_if_ok(), INDEX_TABLE_CLASS)
    return index_pages.select(
        "run_id",
        "run_date",
        "status",
        with_pushdown_barrier(rows["td"].alias("countries")),
    )


def select_countries(index: DataFrame, limit: Column | int | None = None) -> DataFrame:
    """Explode the first ``limit`` countries of a parsed index into rows with ``country_pos`` and ``slug``.

    Rows beyond the limit are not validated. A run whose index failed or is empty keeps one row
    with a null country, and its ``problem`` distinguishes the two cases.
    """
    if limit is not None:
        index = index.withColumn("countries", F.slice("countries", 1, limit))
    problem = F.expr("""CASE WHEN NOT status <=> 200 THEN 'index_status'
                WHEN countries IS NULL OR exists(countries, name -> name IS NULL) THEN 'index_broken'
           END""")
    valid_countries = F.when(F.col("problem").isNull(), F.col("countries"))
    return (
        index.withColumn("problem", problem)
        .select(
            "*", F.posexplode_outer(valid_countries).alias("country_pos", "country")
        )
        .withColumn("slug", slugify("country"))
        .drop("status", "countries")
    )


def with_cells(city_pages: DataFrame) -> DataFrame:
    """Add the ``cells`` of each page's first table, unless they were already stored at ingestion."""
    if "cells" in city_pages.columns:
        return city_pages
    return city_pages.select(
        "*", with_pushdown_barrier(table_rows(_body_if_ok()).alias("cells"))
    )


def parse_city_pages(city_pages: DataFrame) -> DataFrame:
    """Replace each page's body with ``cities`` and ``problem``. ``cities`` is null if the page has a problem."""
    problem = F.expr("""CASE WHEN status IS NULL THEN 'page_transport'
                WHEN status != 200 THEN 'page_status'
                WHEN cells IS NULL OR exists(cells, c -> c.th IS NULL OR c.td IS NULL) THEN 'page_broken'
           END""")
    cities = F.col("cells").cast("array<struct<city: string, population: string>>")
    return (
        with_cells(repartition_if_small(city_pages))
        .withColumn("problem", problem)
        .withColumn("cities", F.when(F.col("problem").isNull(), cities))
        .drop("body", "cells")
    )


def explode_cities(pages: DataFrame, position_col: str = "pos") -> DataFrame:
    """Explode parsed pages into ``city`` and ``population`` rows, with a 0-based position within each page."""
    exploded_cities = F.posexplode("cities").alias(position_col, "listed")
    return (
        pages.select("*", exploded_cities)
        .select("*", "listed.*")
        .drop("cities", "listed", "problem")
    )


def join_city_pages(countries: DataFrame, city_pages: DataFrame) -> DataFrame:
    """Join each selected country to the ``cities`` and ``problem`` from the latest attempt to fetch its page.

    Each page is parsed once before the join, however many index rows reference it, so page bodies are not shuffled for the join.
    """
    attempts = parse_city_pages(city_pages).select(
        *PAGE_KEY, "page_id", "problem", "cities"
    )
    latest_attempts = get_latest_per_key(attempts, PAGE_KEY, ["page_id"])
    joined = join_landed(
        countries.withColumnRenamed("problem", "index_problem"),
        latest_attempts,
        PAGE_KEY,
    )
    problem = "CASE WHEN slug IS NULL THEN index_problem WHEN page_id IS NULL THEN 'page_absent' ELSE problem END"
    return joined.withColumn("problem", F.expr(problem)).drop("index_problem")


def first_failure(strict: bool) -> Column:
    """Aggregate a run's page visits to its first fatal error, or null if there is none."""
    is_fatal = F.col("problem").isin(*INDEX_ERRORS, *(STRICT_ERRORS if strict else ()))
    return F.min(
        F.when(is_fatal, F.struct("country_pos", "problem", "slug", "page_id"))
    )


def find_failed_runs(visits: DataFrame, strict: bool) -> DataFrame:
    """Return one row per failed run, with the ``problem`` and the page that caused the failure."""
    failed_visits = visits.filter(F.col("problem").isNotNull())
    failures = failed_visits.groupBy("run_id").agg(
        first_failure(strict).alias("failure")
    )
    return failures.filter(F.col("failure").isNotNull()).select("run_id", "failure.*")


def list_cities(visits: DataFrame, strict: bool = False) -> DataFrame:
    """Build the city directory, with one row per visited country and city on its page.

    Lenient mode skips pages that are malformed or had a transport error; strict mode drops the whole run.
    """
    if strict:
        visits = anti_join(
            visits, visits.filter(F.col("problem").isin(*STRICT_ERRORS)), "run_id"
        )
    return explode_cities(visits, "city_pos").select(
        "run_id", "run_date", "country_pos", "city_pos", "country", "city", "population"
    )


def get_page_rejects(visits: DataFrame, strict: bool = False) -> DataFrame:
    """Return the failed runs and skipped pages in ``visits``, with their reject reasons."""
    skipped_pages = visits.filter(
        F.col("slug").isNotNull() & F.col("problem").isNotNull()
    )
    run_rejects = to_rejects(
        find_failed_runs(visits, strict), "run", "slug", "page_id", "problem"
    )
    return run_rejects.unionByName(
        to_rejects(skipped_pages, "page", "slug", "page_id", "problem")
    )
