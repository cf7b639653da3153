"""Resolve continents from the two manually maintained lookup tables.

Join keys match exactly: case and whitespace are significant, ``NA`` is a regular code and nulls never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecast_lake.operators.joins import broadcast_if_small

# Continents that have a branch in the wide job.
ROUTES = ("Asia", "Europe", "Africa", "North America", "South America", "Oceania")

# Defaults for a country code missing from the lookup and for a file with no continent column, respectively.
UNMATCHED_CONTINENT = "unknown"
ABSENT_CONTINENT = "Unknown"


def join_continent_by_code(df: DataFrame, code_lookup: DataFrame) -> DataFrame:
    """Left-join ``continent`` on the code in ``country``. Duplicate lookup keys produce one row per match."""
    lookup = code_lookup.select(F.col("cca2").alias("country"), "continent")
    return df.join(broadcast_if_small(lookup), "country", "left")


def join_continent_by_name(df: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """Left-join ``continent`` on the name in ``country``. Duplicate lookup keys produce one row per match."""
    return df.join(
        broadcast_if_small(name_lookup.select("country", "continent")),
        "country",
        "left",
    )


def route_by_continent(cities: DataFrame, routes: Sequence[str] = ROUTES) -> DataFrame:
    """Keep cities whose ``continent`` exactly matches one of ``routes``, renaming the column to ``route_continent``."""
    return cities.filter(F.col("continent").isin(*routes)).withColumnRenamed(
        "continent", "route_continent"
    )


def get_first_matches(lookup: DataFrame, key: str) -> DataFrame:
    """Return each lookup key's number of ``matches`` and the ``continent`` from its first line."""
    first_matches = lookup.groupBy(key).agg(
        F.count("*").alias("matches"),
        F.min_by("continent", "line_no").alias("continent"),
    )
    return broadcast_if_small(first_matches)


def add_first_continent(df: DataFrame, code_lookup: DataFrame) -> DataFrame:
    """Add ``continent`` from the first lookup line matching the code in ``country``, without join fan-out.

    A matching line with no continent yields null. Only unmatched codes yield ``unknown``.
    """
    lookup = get_first_matches(code_lookup, "cca2").withColumnRenamed("cca2", "country")
    continent = F.when(F.col("matches").isNull(), UNMATCHED_CONTINENT).otherwise(
        F.col("continent")
    )
    return (
        df.join(lookup, "country", "left")
        .withColumn("continent", continent)
        .drop("matches")
    )


def count_routes(name_lookup: DataFrame) -> DataFrame:
    """For each country name in the lookup, count the ``routes`` that each of its cities fans out to."""
    route_count = F.count_if(F.col("continent").isin(*ROUTES))
    return broadcast_if_small(
        name_lookup.groupBy("country").agg(route_count.alias("routes"))
    )
