"""Exact k-nearest-neighbour search on the globe, without an all-pairs comparison in dense areas.

Space is divided into a grid of cubes, and dense cubes are subdivided level by level. The smallest cube
with enough cities bounds the search radius of a site (a distinct coordinate pair). The site is compared
only with the cubes of that level within the radius and, for dense cubes, only with their nearest subcubes.
Dense areas are therefore searched in small cubes and sparse areas in large ones, and the number of
candidate pairs grows linearly with the number of cities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecast_lake.functions.geo import (
    EARTH_RADIUS_KM,
    chord_to_arc_km,
    cartesian_km,
    great_circle_km,
)
from forecast_lake.operators.joins import (
    broadcast_if_small,
    hint_sort_merge_join,
    salted_join,
    skew_join,
)
from forecast_lake.operators.rows import get_top_n_per_key, union_by_name
from forecast_lake.workspace import Materializer, materialize, scratch_tables

# Each level divides the cube side length by four; starting from 100 km, the last level is below a micrometre.
_SUBDIVISION_FACTOR = 4
_MAX_LEVELS = 20

# Subdivision stops once no cube contains more sites than this.
_FEW_SITES = 32

# Added to every search radius to cover floating-point error in the coordinates.
_MARGIN_KM = 1e-10

_SITE = ["latitude", "longitude"]
_AXES = ["x", "y", "z"]

# The bounding box of a cube's sites, and the minimum and maximum distance from a site to that box.
_BOUNDING_BOX = [
    f"{bound}({axis}) AS {bound}_{axis}" for axis in _AXES for bound in ("min", "max")
]
_MIN_BOX_DISTANCE = f"sqrt({' + '.join(f'pow(greatest(min_{a} - {a}, {a} - max_{a}, 0), 2)' for a in _AXES)})"
_MAX_BOX_DISTANCE = f"sqrt({' + '.join(f'pow(greatest({a} - min_{a}, max_{a} - {a}), 2)' for a in _AXES)})"


def nearest_neighbours(cities: DataFrame, k: int, max_km: float) -> DataFrame:
    """Find the ``k`` nearest other cities within ``max_km`` of each ``city``, by ``latitude`` and ``longitude``.

    Returns ``city``, a 1-based ``position``, ``neighbour`` and ``distance_km``. Ties are broken by name.
    """
    with scratch_tables(cities.sparkSession) as checkpoint:
        return materialize(
            _search_neighbours(cities, k, max_km, checkpoint), "neighbours"
        )


def _search_neighbours(
    cities: DataFrame, k: int, max_km: float, checkpoint: Materializer
) -> DataFrame:
    normalized_lon = "CASE WHEN abs(latitude) = 90 THEN 0 WHEN longitude = 180 THEN -180 ELSE longitude END"
    cities = checkpoint(
        cities.selectExpr("city", "latitude", f"{normalized_lon} AS longitude"),
        "positions",
    )

    # Cities at the same site share one search. Fetch k + 1 results because a city may match itself. Only
    # the first k + 1 names at a site are needed, since the rest always lose the tie-break.
    top_n = k + 1
    points = checkpoint(
        get_top_n_per_key(cities, _SITE, ["city"], top_n).withColumns(
            cartesian_km(*_SITE)
        ),
        "points",
    )
    searches, last_level = _plan_searches(
        points.filter("position = 1").select(*_SITE, *_AXES), top_n, max_km, checkpoint
    )
    candidates = points.selectExpr(
        "*", f"explode(sequence(0, {last_level})) AS level"
    ).select("*", _containing_cube_id(max_km))
    searches = _explode_search_cubes(searches, max_km)
    if last_level:
        searches = _refine_searches(
            searches,
            checkpoint(_subdivide_dense_cubes(candidates, max_km), "parts"),
            top_n,
            last_level,
            checkpoint,
        )
    pairs = (
        _join_candidates(searches, candidates)
        .withColumn("distance_km", great_circle_km(*_SITE, "to_lat", "to_lon"))
        .filter(
            F.col("distance_km") <= F.least(chord_to_arc_km("reach"), F.lit(max_km))
        )
        .select(*_SITE, "neighbour", "distance_km")
    )
    nearest_per_site = (
        get_top_n_per_key(pairs, _SITE, ["distance_km", "neighbour"], top_n)
        .groupBy(*_SITE)
        .agg(
            F.sort_array(F.collect_list(F.struct("distance_km", "neighbour"))).alias(
                "nearest"
            )
        )
    )
    nearest_excluding_self = (
        f"slice(filter(nearest, near -> near.neighbour != city), 1, {k})"
    )
    return (
        salted_join(cities, nearest_per_site, _SITE, spread_by="city")
        .selectExpr("city", f"posexplode({nearest_excluding_self}) AS (index, near)")
        .selectExpr(
            "city", "index + 1 AS position", "near.neighbour", "near.distance_km"
        )
    )


def _join_candidates(searches: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join each search to the cities in its cube, using a skew join for cubes still dense at the last level."""
    cities = candidates.select("cube", "city", *_SITE).toDF(
        "cube", "neighbour", "to_lat", "to_lon"
    )
    return skew_join(
        cities, hint_sort_merge_join(searches), ["cube"], spread_by="neighbour"
    )


def _subdivide_dense_cubes(candidates: DataFrame, max_km: float) -> DataFrame:
    """Return each non-empty subcube (``part``) of every dense ``cube``, with its ``cities`` count and bounding box."""
    subcube_points = candidates.filter("level > 0").selectExpr(
        "cube AS part", "level - 1 AS level", *_AXES
    )
    subcubes = subcube_points.groupBy(_containing_cube_id(max_km), "part").agg(
        F.count("*").alias("cities"), *map(F.expr, _BOUNDING_BOX)
    )
    total = F.sum("cities").over(Window.partitionBy("cube"))
    return (
        subcubes.withColumn("total", total)
        .filter(F.col("total") > _FEW_SITES)
        .drop("total")
    )


def _refine_searches(
    searches: DataFrame,
    subcubes: DataFrame,
    top_n: int,
    num_levels: int,
    checkpoint: Materializer,
) -> DataFrame:
    """Replace each search of a dense cube with searches of the subcubes that may contain a nearest neighbour.

    A subcube with enough cities tightens the search radius, so an isolated site scans only the near edge of a cluster.
    """
    radius_bound = F.when(
        F.col("cities") >= top_n, F.expr(_MAX_BOX_DISTANCE) + _MARGIN_KM
    )
    radius = F.least("reach", F.min(radius_bound).over(Window.partitionBy(*_SITE)))
    leaf_searches = []
    for _ in range(num_levels):
        expanded = searches.join(subcubes, "cube", "left").withColumn("reach", radius)
        within_radius = expanded.filter(
            f"part IS NULL OR {_MIN_BOX_DISTANCE} <= reach"
        ).select(*searches.columns, "part")
        within_radius = checkpoint(within_radius, "searches")
        leaf_searches.append(within_radius.filter("part IS NULL").drop("part"))
        searches = (
            within_radius.dropna(subset="part")
            .drop("cube")
            .withColumnRenamed("part", "cube")
        )
        if searches.isEmpty():
            break
    return union_by_name([*leaf_searches, searches])


def _plan_searches(
    sites: DataFrame, top_n: int, max_km: float, checkpoint: Materializer
) -> tuple[DataFrame, int]:
    """Return each site with its search ``level`` and Euclidean radius (``reach``), plus the deepest grid level built."""
    bounds = [sites.selectExpr("*", "0 AS level", f"{max_km}D AS reach")]
    for level in range(_MAX_LEVELS):
        sites_with_cube = sites.withColumn("level", F.lit(level)).select(
            "*", _containing_cube_id(max_km)
        )
        cubes = sites_with_cube.groupBy("cube").agg(
            F.count("*").alias("sites"), *map(F.expr, _BOUNDING_BOX)
        )
        eligible_cubes = checkpoint(cubes.filter(F.col("sites") >= top_n), "cubes")
        sites = sites_with_cube.join(broadcast_if_small(eligible_cubes), "cube")
        sites = sites.selectExpr(
            *_SITE, *_AXES, "level", f"{_MAX_BOX_DISTANCE} AS reach"
        )
        if eligible_cubes.filter(F.col("sites") > _FEW_SITES).isEmpty():
            bounds.append(sites)
            break
        sites = checkpoint(sites, "crowded-sites")
        bounds.append(sites)

    tightest_bounds = F.max("level").alias("level"), (
        F.min("reach") + _MARGIN_KM
    ).alias("reach")
    return union_by_name(bounds).groupBy(*_SITE, *_AXES).agg(*tightest_bounds), level


def _explode_search_cubes(searches: DataFrame, max_km: float) -> DataFrame:
    """Explode each site into one row per ``cube`` that overlaps its search range."""
    for axis in _AXES:
        low, high = (_cell_index(f"{axis} {sign} reach", max_km) for sign in "-+")
        searches = searches.selectExpr(
            "*", f"explode(sequence({low}, {high})) AS cell_{axis}"
        )
    # Prune cubes entirely above or below the Earth's surface. Half a cube's diagonal is under 0.9 side lengths.
    centre_norm_squared = " + ".join(f"pow(cell_{axis} + 0.5D, 2)" for axis in _AXES)
    surface_searches = searches.filter(
        f"abs(sqrt({centre_norm_squared}) - {EARTH_RADIUS_KM} / {_cube_side_length(max_km)}) < 0.9"
    )
    return surface_searches.select(
        *_SITE, *_AXES, "reach", _cube_id(*(f"cell_{axis}" for axis in _AXES))
    )


def _cube_side_length(max_km: float) -> str:
    return f"({max_km}D / pow({_SUBDIVISION_FACTOR}, level))"


def _cell_index(coordinate: str, max_km: float) -> str:
    return f"floor(({coordinate}) / {_cube_side_length(max_km)})"


def _cube_id(*cells: str) -> Column:
    """Hash the level and cell indices into a cube ID. A hash collision only adds candidates to a search."""
    return F.expr(f"xxhash64(level, {', '.join(cells)}) AS cube")


def _containing_cube_id(max_km: float) -> Column:
    return _cube_id(*(_cell_index(axis, max_km) for axis in _AXES))
