"""Dashboard tables built from the latest forecast for each city and instant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecast_lake.functions.weather import (
    DIRECTION_RANGE,
    compass_sector,
    has_precipitation,
)
from forecast_lake.operators.cities import (
    CITY_KEY,
    get_daily_populations,
    latest_population,
)
from forecast_lake.operators.history import (
    get_latest_forecasts,
    get_daily_issues,
    join_final_forecasts,
)
from forecast_lake.operators.rows import get_top_n_per_key
from forecast_lake.sinks.tables import publish
from forecast_lake.sources.lake import read_table
from forecast_lake.workspace import new_temp_path


def _read_latest_forecasts(
    spark: SparkSession, lake: str, *value_columns: str
) -> DataFrame:
    return get_latest_forecasts(
        read_table(spark, lake, "forecast_history"), *value_columns
    )


def city_daily_summary(
    spark: SparkSession, lake: str, out: str | None = None
) -> DataFrame:
    """Write the daily weather summary per city, partitioned by date.

    ``wet_instants`` counts the forecasts with precipitation. ``main_condition`` is the most frequent weather
    condition, with ties broken by name.
    """
    out = out or new_temp_path(spark, "daily-summary")
    summary_df = summarise_days(read_table(spark, lake, "forecast_history"))
    return publish(
        summary_df.hint("rebalance", "date"), f"{out}/summary", partition_by="date"
    )


def summarise_days(history_df: DataFrame) -> DataFrame:
    """Compute the rows of :func:`city_daily_summary`. Each date depends only on the history rows for that date."""
    latest_df = get_latest_forecasts(
        history_df, "temperature", "windgust", "pop", "weathercode", "weather_main"
    )
    return latest_df.groupBy("city", "date").agg(
        F.count("*").alias("instants"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("mean_temperature"),
        F.max("windgust").alias("max_windgust"),
        F.max("pop").alias("max_pop"),
        F.count_if(has_precipitation()).alias("wet_instants"),
        F.mode("weather_main", deterministic=True).alias("main_condition"),
    )


def continent_rollup(spark: SparkSession, lake: str) -> DataFrame:
    """Roll up each date's forecasts to country, continent and world level.

    ``level`` distinguishes totals from groups with a null continent or country. ``wet_share`` is the fraction of
    forecasts with precipitation among those that have a weather code.
    """
    latest_df = _read_latest_forecasts(
        spark, lake, "continent", "country", "temperature", "windspeed", "weathercode"
    )
    # Pre-aggregate by city, since the grouping sets triple their input rows.
    city_stats_df = latest_df.groupBy("date", "continent", "country", "city").agg(
        F.count("*").alias("instants"),
        F.sum("temperature").alias("degrees"),
        F.count("temperature").alias("temperatures"),
        F.max("windspeed").alias("windspeed"),
        F.count_if(has_precipitation()).alias("wet_codes"),
        F.count("weathercode").alias("codes"),
    )
    grouping_sets = [["date", "continent", "country"], ["date", "continent"], ["date"]]
    level_case_sql = "CASE WHEN grouping(continent) = 1 THEN 'world' WHEN grouping(country) = 1 THEN 'continent'"
    rollup_df = city_stats_df.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.expr(f"{level_case_sql} ELSE 'country' END AS level"),
        F.expr("sum(instants) AS instants"),
        F.expr("count(DISTINCT city) AS cities"),
        F.expr("try_divide(sum(degrees), sum(temperatures)) AS mean_temperature"),
        F.expr("max(windspeed) AS max_windspeed"),
        F.expr("try_divide(sum(wet_codes), sum(codes)) AS wet_share"),
    )
    return rollup_df.select(
        "date",
        "level",
        "continent",
        "country",
        "instants",
        "cities",
        "mean_temperature",
        "max_windspeed",
        "wet_share",
    )


def population_weighted_temperature(spark: SparkSession, lake: str) -> DataFrame:
    """Compute each country's daily mean temperature, weighted by city population.

    Forecasts identify a city only by name, so a shared name joins to every country that lists it.
    """
    daily_temperatures_df = (
        _read_latest_forecasts(spark, lake, "temperature")
        .filter(F.col("temperature").isNotNull())
        .groupBy("city", "date")
        .agg(F.avg("temperature").alias("temperature"))
    )
    populations_df = (
        get_daily_populations(read_table(spark, lake, "city_listings"))
        .groupBy(*CITY_KEY)
        .agg(latest_population()["population"].alias("population"))
        .filter(F.col("population") > 0)
    )
    return (
        daily_temperatures_df.join(populations_df, "city")
        .groupBy("country", "date")
        .agg(
            F.expr("count(*) AS cities"),
            F.expr("sum(population) AS people"),
            F.expr(
                "sum(temperature * population) / sum(population) AS weighted_temperature"
            ),
        )
    )


def extreme_cities(spark: SparkSession, lake: str, count: int = 10) -> DataFrame:
    """Rank the hottest, coldest and windiest cities per continent and date.

    Each ``category`` lists the top ``count`` cities by their most extreme daily ``reading``. Ties are broken by name.
    """
    latest_df = _read_latest_forecasts(
        spark, lake, "continent", "temperature", "windspeed"
    )
    extremes_df = latest_df.groupBy("continent", "date", "city").agg(
        F.max("temperature").alias("hottest"),
        F.min("temperature").alias("coldest"),
        F.max("windspeed").alias("windiest"),
    )
    long_df = extremes_df.unpivot(
        ["continent", "date", "city"], None, "category", "reading"
    ).dropna(subset="reading")
    most_extreme_first = F.expr("IF(category = 'coldest', reading, -reading)")
    ranked_df = get_top_n_per_key(
        long_df, ["continent", "date", "category"], [most_extreme_first, "city"], count
    )
    return ranked_df.select(
        "continent", "date", "category", "position", "city", "reading"
    )


def wind_rose(spark: SparkSession, lake: str) -> DataFrame:
    """Aggregate each country's wind forecasts by compass sector.

    ``share`` is the sector's fraction of the country's forecasts. Invalid directions and speeds are filtered out.
    """
    sectors_df = (
        _read_latest_forecasts(spark, lake, "country", "winddirection", "windspeed")
        .filter(
            F.col("winddirection").between(*DIRECTION_RANGE) & (F.col("windspeed") >= 0)
        )
        .groupBy("country", compass_sector("winddirection").alias("sector"))
        .agg(
            F.count("*").alias("instants"),
            F.avg("windspeed").alias("mean_windspeed"),
            F.max("windspeed").alias("max_windspeed"),
        )
    )
    share = F.col("instants") / F.sum("instants").over(Window.partitionBy("country"))
    return sectors_df.select(
        "country",
        "sector",
        "instants",
        share.alias("share"),
        "mean_windspeed",
        "max_windspeed",
    )


def revision_by_lead(spark: SparkSession, lake: str) -> DataFrame:
    """Compute temperature error metrics against the same-day forecast, by continent and lead time in days.

    The same-day forecast is a proxy for the observed value. A positive ``bias`` means that earlier forecasts
    overestimated the temperature.
    """
    history_df = read_table(spark, lake, "forecast_history").filter(
        F.col("temperature").isNotNull()
    )
    pairs_df = join_final_forecasts(
        get_daily_issues(history_df, "temperature", "continent"),
        "temperature",
        "continent",
    )
    return (
        pairs_df.selectExpr(
            "final_continent AS continent",
            "lead_days",
            "temperature - final_temperature AS error",
        )
        .groupBy("continent", "lead_days")
        .agg(
            F.expr("count(*) AS pairs"),
            F.expr("avg(error) AS bias"),
            F.expr("avg(abs(error)) AS mean_abs"),
            F.expr("sqrt(avg(error * error)) AS rms"),
        )
    )
