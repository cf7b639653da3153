"""City and country dimension tables, built from the daily city listings and the lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from forecast_lake import schemas
from forecast_lake.formats import CSV
from forecast_lake.operators.cities import (
    CITY_KEY,
    get_daily_populations,
    latest_population,
)
from forecast_lake.operators.continents import UNMATCHED_CONTINENT, get_first_matches
from forecast_lake.operators.joins import broadcast_if_small
from forecast_lake.operators.rows import collect_distinct_dates
from forecast_lake.schemas import DATE, DOUBLE, LONG, TEXT
from forecast_lake.sinks.tables import SnapshotTable, publish
from forecast_lake.sources.csv_files import scan_csv, scan_lookup
from forecast_lake.sources.lake import read_table
from forecast_lake.workspace import new_temp_path

CITY_DIMENSION = schemas.columns(
    country=TEXT,
    city=TEXT,
    days=ArrayType(DATE),
    counted_on=DATE,
    population=LONG,
    cca2=TEXT,
    country_share=DOUBLE,
)


def merge_listings(
    table: SnapshotTable, listings: DataFrame, country_stats: DataFrame
) -> None:
    """Upsert city listings into the dimension.

    The dimension stores the set of days each city was listed, so days can arrive out of order or be reprocessed.
    """
    updates = get_daily_populations(listings).withColumn("days", F.array("counted_on"))
    # collect_list is bounded: each city has one existing row plus one new row per day.
    cities = (
        updates.unionByName(table.read().select(*updates.columns))
        .groupBy(*CITY_KEY)
        .agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("days")))).alias(
                "days"
            ),
            latest_population().alias("latest"),
        )
        .select(*CITY_KEY, "days", "latest.*")
    )
    countries = broadcast_if_small(country_stats.select("country", "cca2", "pop2024"))
    enriched = cities.join(countries, "country", "left")
    table.replace(
        enriched.withColumn("country_share", F.try_divide("population", "pop2024"))
    )


def city_dimension(spark: SparkSession, lake: str, out: str | None = None) -> DataFrame:
    """Maintain one row per listed city, with its latest numeric population and share of the country's population.

    A new table is backfilled from all days before the latest. Every run then merges the missing days and
    reprocesses the table's last day onward, since those listings may have grown.
    """
    out = out or new_temp_path(spark, "city-dimension")
    listings = read_table(spark, lake, "city_listings")
    stats = read_table(spark, lake, "country_stats")
    table = SnapshotTable(spark, f"{out}/cities", CITY_DIMENSION)
    last_day = F.lit(listings.agg(F.max("run_date")).first()[0])
    if table.location() is None:
        merge_listings(table, listings.filter(F.col("run_date") < last_day), stats)
    complete_days = collect_distinct_dates(table.read(), F.explode("days"))[:-1]
    merge_listings(
        table,
        listings.filter(
            ~F.col("run_date").isin(complete_days) | (F.col("run_date") == last_day)
        ),
        stats,
    )
    return table.read().selectExpr(
        *CITY_KEY,
        "array_min(days) AS first_seen",
        "array_max(days) AS last_seen",
        "CAST(size(days) AS BIGINT) AS days_listed",
        "population",
        "cca2",
        "country_share",
    )


def city_population_versions(
    spark: SparkSession, lake: str, out: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of city populations, with each version valid until the next change.

    Days without a parseable population neither open nor close a version. Reverting to an earlier value opens a
    new version. The current version's ``valid_to`` is null.
    """
    out = out or new_temp_path(spark, "population-versions")
    city_window = Window.partitionBy(*CITY_KEY).orderBy("counted_on")
    versions = (
        get_daily_populations(read_table(spark, lake, "city_listings"))
        .filter(F.col("population").isNotNull())
        .withColumn("previous", F.lag("population").over(city_window))
        .filter("NOT population <=> previous")
        .select(
            *CITY_KEY,
            F.col("counted_on").alias("valid_from"),
            F.lead("counted_on").over(city_window).alias("valid_to"),
            F.row_number().over(city_window).alias("version"),
            "population",
        )
    )
    return publish(versions, f"{out}/versions")


def resolve_countries(
    country_stats: DataFrame, by_code: DataFrame, by_name: DataFrame
) -> DataFrame:
    """Return each country's match count in both lookups and the continent of the first match in each."""
    code_matches = get_first_matches(by_code, "cca2").toDF(
        "cca2", "code_matches", "code_continent"
    )
    name_matches = get_first_matches(by_name, "country").toDF(
        "country", "name_matches", "name_continent"
    )
    resolved = country_stats.join(code_matches, "cca2", "left").join(
        name_matches, "country", "left"
    )
    return resolved.selectExpr(
        "place",
        "country",
        "cca2",
        "pop2024",
        "area",
        "un_member",
        "coalesce(code_matches, 0) AS code_matches",
        "coalesce(name_matches, 0) AS name_matches",
        f"IF(code_matches IS NULL, '{UNMATCHED_CONTINENT}', code_continent) AS code_continent",
        "name_continent",
    )


def country_lookup_files(
    spark: SparkSession, lake: str, out: str | None = None
) -> DataFrame:
    """Export the three manually maintained tables as one CSV file each, and resolve every country from them.

    The result shows which countries are missing or duplicated in a lookup, and where the two lookups disagree.
    """
    out = out or new_temp_path(spark, "lookups")

    def export_table(name: str, sort_col: str) -> str:
        # These tables have only a few rows per country, so a single partition is enough.
        rows = (
            read_table(spark, lake, name)
            .coalesce(1)
            .sortWithinPartitions(sort_col)
            .drop("line_no")
        )
        table = SnapshotTable(spark, f"{out}/{name}", rows.schema, file_format=CSV)
        table.replace(rows)
        return table.location()

    return resolve_countries(
        scan_csv(spark, export_table("country_stats", "place"), schemas.COUNTRY_STATS),
        scan_lookup(
            spark,
            export_table("continent_by_code", "line_no"),
            schemas.CONTINENT_BY_CODE,
        ),
        scan_lookup(
            spark,
            export_table("continent_by_name", "line_no"),
            schemas.CONTINENT_BY_NAME,
        ),
    )
