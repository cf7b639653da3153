"""Time series reports on each city's forecasts: gaps, heat and frost spells, and hourly resampling.

Forecast times are only sorted within one city and day. Windows partitioned by city see one row per
day, so partitions stay small even for the most frequent city name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecast_lake.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    date_hour_to_epoch,
    epoch_to_timestamp,
    start_of_day,
)
from forecast_lake.operators.history import ISSUE_ORDER, get_latest_forecasts
from forecast_lake.operators.rows import get_latest_per_key
from forecast_lake.sources.lake import read_table

FORECAST_STEP_SECONDS = 3 * SECONDS_PER_HOUR
MAX_INTERPOLATED_SECONDS = 6 * SECONDS_PER_HOUR

HEAT_CELSIUS = 30
FROST_CELSIUS = 0
MIN_SPELL_DAYS = 3


def forecast_gaps(spark: SparkSession, lake: str) -> DataFrame:
    """Find gaps longer than one forecast step in each city's forecasts, across all runs.

    Missed and failed runs are never backfilled, so these gaps are permanent. Time before a city's first forecast
    or after its last does not count as a gap.
    """
    # Each collected set is bounded by the 86,400 possible timestamps in a day.
    daily_timestamps = (
        read_table(spark, lake, "forecast_history")
        .filter(F.col("city").isNotNull())
        .groupBy("city", "date")
        .agg(
            F.sort_array(F.collect_set(date_hour_to_epoch("date", "hour"))).alias(
                "instants"
            )
        )
        .withColumn(
            "before",
            F.lag(F.array_max("instants")).over(
                Window.partitionBy("city").orderBy("date")
            ),
        )
    )
    intervals = "transform(instants, (instant, i) -> struct(IF(i = 0, before, instants[i - 1]) AS since, instant))"
    return (
        daily_timestamps.selectExpr("city", f"inline({intervals}) AS (since, until)")
        .filter(F.col("until") - F.col("since") > FORECAST_STEP_SECONDS)
        .select(
            "city",
            epoch_to_timestamp("since").alias("gap_start"),
            epoch_to_timestamp("until").alias("gap_end"),
            ((F.col("until") - F.col("since")) / SECONDS_PER_HOUR).alias("gap_hours"),
        )
    )


def heat_and_frost_spells(spark: SparkSession, lake: str) -> DataFrame:
    """Find each city's spells of three or more consecutive hot days or frost days.

    A hot day reaches 30 degrees Celsius and a frost day falls below 0; a day without temperatures ends a
    spell. ``peak`` is the spell's most extreme temperature.
    """
    extreme_days = (
        get_latest_forecasts(read_table(spark, lake, "forecast_history"), "temperature")
        .groupBy("city", "date")
        .agg(F.max("temperature").alias("heat"), F.min("temperature").alias("frost"))
        .unpivot(["city", "date"], None, "kind", "reading")
        .filter(
            f"IF(kind = 'heat', reading >= {HEAT_CELSIUS}, reading < {FROST_CELSIUS})"
        )
    )
    # Gaps and islands: date minus row number is constant across consecutive dates.
    spell_key = F.date_sub(
        "date", F.row_number().over(Window.partitionBy("city", "kind").orderBy("date"))
    )
    return (
        extreme_days.withColumn("spell", spell_key)
        .groupBy("city", "kind", "spell")
        .agg(
            F.expr("min(date) AS first_date"),
            F.expr("max(date) AS last_date"),
            F.expr("int(count(*)) AS days"),
            F.expr("IF(kind = 'heat', max(reading), min(reading)) AS peak"),
        )
        .filter(F.col("days") >= MIN_SPELL_DAYS)
        .drop("spell")
    )


def hourly_resample(spark: SparkSession, lake: str) -> DataFrame:
    """Resample each city's temperature to whole hours, interpolating linearly across gaps of up to six hours.

    ``interpolated`` flags the hours with no forecast of their own. Nothing is filled across longer gaps or
    extrapolated beyond a city's first and last forecast.
    """
    points = (
        get_latest_forecasts(read_table(spark, lake, "forecast_history"), "temperature")
        .filter(F.col("temperature").isNotNull())
        .select(
            "city",
            "date",
            date_hour_to_epoch("date", "hour").alias("instant"),
            "temperature",
        )
    )
    # Copy each day's early points into the previous day's window partition to interpolate across midnight.
    is_early = f"pmod(instant, {SECONDS_PER_DAY}) < {MAX_INTERPOLATED_SECONDS}"
    with_overlap = points.selectExpr(
        "*", f"explode(IF({is_early}, array(0, 1), array(0))) AS days_back"
    )
    day_window = Window.partitionBy("city", F.date_sub("date", "days_back")).orderBy(
        "instant"
    )
    segments = with_overlap.withColumn(
        "next", F.lead(F.struct("instant", "temperature")).over(day_window)
    )

    segment_end = f"IF(next.instant - instant <= {MAX_INTERPOLATED_SECONDS}, next.instant - 1, instant)"
    hour_start = f"instant - pmod(instant, {SECONDS_PER_HOUR})"
    interpolated_value = "temperature + (next.temperature - temperature) * (at - instant) / (next.instant - instant)"
    return (
        segments.filter("days_back = 0")
        .selectExpr(
            "*",
            f"explode(sequence({hour_start}, {segment_end}, {SECONDS_PER_HOUR}L)) AS at",
        )
        .filter("at >= instant")
        .select(
            "city",
            epoch_to_timestamp("at").alias("valid_at"),
            F.expr(
                f"IF(at = instant, temperature, {interpolated_value}) AS temperature"
            ),
            F.expr("at != instant AS interpolated"),
        )
    )


def forecast_as_of(spark: SparkSession, lake: str) -> DataFrame:
    """Return each listed city's noon forecast as of the start of the day it was listed.

    The point-in-time cutoff uses load time, not issue time. If there is no noon forecast, falls back to the
    latest one between 09:00 and noon.
    """
    output_columns = ["row_id", "run_date", "hour", "temperature", "weathercode"]
    candidates = (
        read_table(spark, lake, "forecast_history")
        .filter(
            F.col("hour").between("09:00:00", "12:00:00")
            & (F.col("loaded_at") < start_of_day("date"))
        )
        .select(F.col("date").alias("listed_on"), "city", *output_columns)
    )
    latest = get_latest_per_key(
        candidates, ["listed_on", "city"], ["hour", *ISSUE_ORDER]
    )
    listings = (
        read_table(spark, lake, "city_listings")
        .selectExpr("run_date AS listed_on", "city")
        .dropna()
        .distinct()
    )
    return listings.join(latest, ["listed_on", "city"], "left").withColumnRenamed(
        "run_date", "issued_on"
    )
