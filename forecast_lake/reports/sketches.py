"""Approximate aggregates from bounded-size sketches, computed in a single pass over a table."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecast_lake.operators.history import INSTANT_KEY
from forecast_lake.sinks.tables import publish
from forecast_lake.sources.lake import read_table
from forecast_lake.workspace import new_temp_path

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Sketches of 2^14 hashes take 128 KiB and have a standard error of 0.8%.
SKETCH_BITS = 14

_MERGE_GROUPS = 512


def approx_temperature_quantiles(spark: SparkSession, lake: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentile of all stored temperatures per continent and date.

    Each estimate is a value from the data, within 0.05% of the true rank. ``readings`` is an exact count.
    """
    quantiles = F.percentile_approx("temperature", [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    return (
        read_table(spark, lake, "forecast_history")
        .filter(F.col("temperature").isNotNull())
        .groupBy("continent", "date")
        .agg(F.count("*").alias("readings"), quantiles.alias("q"))
        .selectExpr(
            "continent", "date", "readings", "q[0] AS p05", "q[1] AS p50", "q[2] AS p95"
        )
    )


def build_coverage_sketches(history_df: DataFrame) -> DataFrame:
    """Compute ``row_count`` and mergeable theta sketches of ``cities`` and ``instants`` per run date.

    A theta sketch keeps the smallest hashes it has seen. Unlike with HyperLogLog, its estimate does
    not depend on row order, duplicates or partitioning.
    """
    return (
        history_df.filter(F.col("city").isNotNull())
        .groupBy("run_date")
        .agg(
            F.count("*").alias("row_count"),
            F.theta_sketch_agg(F.xxhash64("city"), SKETCH_BITS).alias("cities"),
            F.theta_sketch_agg(F.xxhash64(*INSTANT_KEY), SKETCH_BITS).alias("instants"),
        )
    )


def estimate_coverage(
    sketches_df: DataFrame, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Merge the saved sketches of an inclusive date range into one row of distinct city and instant estimates."""
    return sketches_df.filter(F.col("run_date").between(start_date, end_date)).agg(
        *(
            F.theta_sketch_estimate(F.theta_union_agg(name, SKETCH_BITS)).alias(name)
            for name in ("cities", "instants")
        )
    )


def approx_distinct_coverage(
    spark: SparkSession, lake: str, out: str | None = None
) -> DataFrame:
    """Estimate the daily and cumulative distinct counts of loaded cities and instants.

    The daily sketches are saved in ``<out>/sketches``, so :func:`estimate_coverage` can query any date range
    without rescanning the history.
    """
    out = out or new_temp_path(spark, "coverage")
    sketches_df = publish(
        build_coverage_sketches(read_table(spark, lake, "forecast_history")),
        f"{out}/sketches",
    )
    # An unpartitioned window is safe here: the input has only one row per calendar day.
    cumulative_window = Window.orderBy("run_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    sketch_columns = ("cities", "instants")
    return sketches_df.select(
        "run_date",
        "row_count",
        *(F.theta_sketch_estimate(name).alias(name) for name in sketch_columns),
        *(
            F.theta_sketch_estimate(
                F.theta_union_agg(name, SKETCH_BITS).over(cumulative_window)
            ).alias(f"{name}_so_far")
            for name in sketch_columns
        ),
    )


def approx_frequent_names(
    spark: SparkSession, lake: str, share: float = 0.002
) -> DataFrame:
    """Find the city names that account for at least ``share`` of all requests, in bounded memory.

    A frequent-items sketch with m counters has an error of at most 3.5/m of the row count. It is sized for an
    error below ``share / 4``, and the threshold is ``0.75 * share``. As a result, no name that reaches ``share``
    is missed, and none below ``share / 2`` is reported.
    """
    num_counters = math.ceil(20 / share)
    # Pre-aggregate by groups of partitions to bound the number of sketches in the final merge.
    partial_sketches_df = (
        read_table(spark, lake, "forecast_responses")
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)))
        .agg(
            F.expr("count(*) AS total"),
            F.expr(f"approx_top_k_accumulate(city, {num_counters}) AS names"),
        )
    )
    # Spark cannot combine zero sketches. Grouping by a constant key makes empty tasks skip the merge.
    merged_df = partial_sketches_df.groupBy(F.lit("all")).agg(
        F.expr("sum(total) AS total"),
        F.expr(f"approx_top_k_combine(names, {num_counters}) AS names"),
    )
    top_k = f"inline(approx_top_k_estimate(names, {math.ceil(2 / share)})) AS (city, requests)"
    return (
        merged_df.selectExpr("total", top_k)
        .filter(F.col("requests") >= 0.75 * share * F.col("total"))
        .drop("total")
    )
