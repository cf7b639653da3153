"""Valid ranges and column expressions for the forecast service's weather codes and measurements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive ranges of physically plausible values.
TEMPERATURE_RANGE = (-90, 60)
HUMIDITY_RANGE = (0, 100)
WINDSPEED_RANGE = (0, 120)
DIRECTION_RANGE = (0, 360)
PROBABILITY_RANGE = (0, 1)

# Weather code range covering thunderstorms, drizzle, rain and snow.
PRECIPITATION_CODES = (200, 699)

COMPASS_SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


def has_precipitation(weathercode: str = "weathercode") -> Column:
    """Return whether the weather code indicates precipitation, or null if the code is null."""
    return F.col(weathercode).between(*PRECIPITATION_CODES)


def compass_sector(degrees: str) -> Column:
    """Map a direction from 0 to 360 degrees to the nearest of the eight compass points."""
    num_sectors = len(COMPASS_SECTORS)
    sector_index = F.floor(F.col(degrees) / (360 / num_sectors) + 0.5).cast("int")
    return F.get(F.lit(list(COMPASS_SECTORS)), sector_index % num_sectors)
