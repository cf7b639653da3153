"""Geospatial reports on the forecast cities: nearest neighbours, aliases and precipitation regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecast_lake.functions.graphs import label_map_cells
from forecast_lake.functions.weather import has_precipitation
from forecast_lake.operators.components import connected_components
from forecast_lake.operators.history import ISSUE_ORDER, get_latest_forecasts
from forecast_lake.operators.joins import salted_join
from forecast_lake.operators.neighbours import nearest_neighbours
from forecast_lake.operators.rows import get_latest_per_key
from forecast_lake.sources.lake import read_table
from forecast_lake.workspace import materialize

_PLACE = ["latitude", "longitude"]
_VALID_COORDINATES = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"


def nearest_cities(
    spark: SparkSession, lake: str, count: int = 3, max_km: float = 100
) -> DataFrame:
    """Find each city's nearest forecast cities, as fallbacks for when its own request fails.

    A city's position comes from its latest row with valid coordinates. Returns up to ``count`` neighbours per city
    within a great-circle distance of ``max_km``.
    """
    valid_rows = read_table(spark, lake, "forecast_history").filter(
        f"city IS NOT NULL AND {_VALID_COORDINATES}"
    )
    positions = get_latest_per_key(
        valid_rows.select("city", *ISSUE_ORDER, *_PLACE), ["city"], ISSUE_ORDER
    )
    return nearest_neighbours(positions, count, max_km)


def city_alias_groups(spark: SparkSession, lake: str) -> DataFrame:
    """Group the city names that the service resolved to the same coordinates, directly or transitively.

    Aliases cause redundant requests for the same forecast. Returns one row per name, with its group's first name in
    sort order as ``group_city`` and the group's name and location counts.
    """
    history = read_table(spark, lake, "forecast_history")
    city_locations = materialize(
        history.select("city", *_PLACE).dropna().distinct(), "sightings"
    )

    # Linking each name to the first name at its location gives the same connected components as linking all pairs.
    hubs = city_locations.groupBy(*_PLACE).agg(F.min("city").alias("hub"))
    edges = materialize(
        salted_join(city_locations, hubs, _PLACE, spread_by="city").select(
            "city", "hub"
        ),
        "links",
    )
    components = connected_components(edges.filter("city != hub").toDF("left", "right"))

    city_components = (
        edges.groupBy("city")
        .agg(F.expr("count_if(city = hub) AS places"))
        .join(components.withColumnRenamed("node", "city"), "city", "left")
        .withColumn("component", F.coalesce("component", "city"))
    )
    city_components = materialize(city_components, "names")
    groups = city_components.groupBy("component").agg(
        F.min("city").alias("group_city"),
        F.count("*").alias("group_names"),
        F.sum("places").alias("group_places"),
    )
    return salted_join(city_components, groups, ["component"], spread_by="city").drop(
        "component", "places"
    )


def rain_regions(spark: SparkSession, lake: str) -> DataFrame:
    """Group adjacent one-degree grid cells with forecast precipitation into regions, for each forecast time.

    Returns one row per forecast time and cell with precipitation. A region is identified by its southernmost,
    then westernmost cell.
    """
    latest = get_latest_forecasts(
        read_table(spark, lake, "forecast_history"), "weathercode", *_PLACE
    )
    cell_lat = F.expr("int(floor(latitude)) AS cell_lat")
    cell_lon = F.expr("IF(longitude = 180, -180, int(floor(longitude))) AS cell_lon")
    precipitation_rows = latest.filter(has_precipitation()).filter(_VALID_COORDINATES)
    cells = precipitation_rows.groupBy("date", "hour", cell_lat, cell_lon).agg(
        F.count("*").alias("cities")
    )
    # The grid has 181 x 360 cells, so each forecast time fits in one task regardless of the number of cities.
    return cells.groupBy("date", "hour").applyInArrow(
        label_map_cells,
        "date date, hour string, cell_lat int, cell_lon int, cities bigint, "
        "region_lat int, region_lon int, region_cells bigint",
    )
