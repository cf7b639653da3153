"""Extract populations from the daily city lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecast_lake.functions.text import parse_population

CITY_KEY = ["country", "city"]


def get_daily_populations(listings: DataFrame) -> DataFrame:
    """Return the maximum parsed ``population`` per non-null city key and ``counted_on`` date, or null if none parses."""
    return (
        listings.dropna(subset=CITY_KEY)
        .groupBy(*CITY_KEY, F.col("run_date").alias("counted_on"))
        .agg(F.max(parse_population("population")).alias("population"))
    )


def latest_population() -> Column:
    """Aggregate daily populations to a struct of the latest non-null ``population`` and its ``counted_on`` date."""
    return F.max(
        F.when(F.col("population").isNotNull(), F.struct("counted_on", "population"))
    )
