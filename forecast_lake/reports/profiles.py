"""Column profiles of staged files and loaded rows, to detect bad file deliveries or loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecast_lake.functions.casts import BIGINT_PATTERN, DECIMAL_PATTERN, matches
from forecast_lake.operators.records import explode_records, header_fields
from forecast_lake.schemas import DOUBLE, INT, WIDE_VALUES
from forecast_lake.sources.lake import read_table

MEASURES = [field.name for field in WIDE_VALUES if field.dataType in (INT, DOUBLE)]

# From narrowest to widest: a column takes the widest type among its values.
INFERRED_TYPES = ["empty", "bigint", "double", "string"]


def csv_type_inference(spark: SparkSession, lake: str) -> DataFrame:
    """Infer the column types of each staged file from all its records, and count missing values.

    Comparing files reveals schema drift between deliveries. Returns one row per file and header field,
    typed ``empty``, ``bigint``, ``double`` or ``string``; a single ``1013.0`` widens an integer column to double.
    """
    files = read_table(spark, lake, "staged_files")
    headers = files.select(
        "file_id", "layout", F.posexplode(header_fields()).alias("pos", "column_name")
    )
    records = explode_records(
        files.select("file_id", "content", F.array_size(header_fields()).alias("width"))
    )
    values = (
        records.filter(F.col("record_no").isNotNull())
        .selectExpr("file_id", "fields", "explode(sequence(0, width - 1)) AS pos")
        .selectExpr("file_id", "pos", "get(fields, pos) AS value")
    )
    type_index = f"""CASE WHEN value IS NULL THEN 0
                          WHEN {matches("value", BIGINT_PATTERN)} THEN 1
                          WHEN {matches("value", DECIMAL_PATTERN)} THEN 2
                          ELSE 3 END"""
    column_stats = values.groupBy("file_id", "pos").agg(
        F.expr(f"max({type_index}) AS widest"),
        F.expr("count_if(value IS NULL) AS missing"),
    )
    return (
        headers.join(column_stats, ["file_id", "pos"], "left")
        .fillna(0, ["widest", "missing"])
        .withColumn("inferred_type", F.get(F.lit(INFERRED_TYPES), "widest"))
        .select("file_id", "pos", "layout", "column_name", "inferred_type", "missing")
    )


def history_profile(spark: SparkSession, lake: str) -> DataFrame:
    """Profile each day's loaded measures for nulls, distinct values, range and mean.

    Returns one row per run date and measure. Rows are neither deduplicated nor filtered, since the profile is meant
    to reveal duplicates and invalid values.
    """
    values = f"posexplode(array({', '.join(f'double({name})' for name in MEASURES)})) AS (index, value)"
    # Measures have low cardinality, so pre-aggregating by value keeps the shuffle small.
    frequencies = (
        read_table(spark, lake, "forecast_history")
        .selectExpr("run_date", values)
        .groupBy("run_date", "index", "value")
        .agg(F.count("*").alias("times"))
    )
    return frequencies.groupBy(
        "run_date", F.get(F.lit(MEASURES), "index").alias("measure")
    ).agg(
        F.expr("sum(times) AS row_count"),
        F.expr("sum(IF(value IS NULL, times, 0)) AS null_count"),
        F.expr("count(value) AS distinct_count"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
        F.expr(
            "sum(value * times) / sum(IF(value IS NULL, NULL, times)) AS mean_value"
        ),
    )
