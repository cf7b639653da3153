"""Distances on a spherical Earth. Arguments are column names; angles are in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371


def great_circle_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Compute the haversine distance, which is numerically stable for nearby points."""
    haversine = f"""pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"""
    return F.expr(f"2 * {EARTH_RADIUS_KM} * asin(least(1, sqrt({haversine})))")


def cartesian_km(lat: str, lon: str) -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y`` and ``z``, which avoids special cases at the poles and antimeridian."""
    return {
        "x": F.expr(f"{EARTH_RADIUS_KM} * cos(radians({lat})) * cos(radians({lon}))"),
        "y": F.expr(f"{EARTH_RADIUS_KM} * cos(radians({lat})) * sin(radians({lon}))"),
        "z": F.expr(f"{EARTH_RADIUS_KM} * sin(radians({lat}))"),
    }


def chord_to_arc_km(chord_km: str) -> Column:
    """Convert the straight-line distance ``chord_km`` to a great-circle distance."""
    return F.expr(
        f"2 * {EARTH_RADIUS_KM} * asin(least(1, {chord_km} / {2 * EARTH_RADIUS_KM}))"
    )
