"""Maintenance of the loaded forecast table: upsert, compact, retag, validate and export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecast_lake import schemas
from forecast_lake.functions import weather
from forecast_lake.operators.answers import (
    deduplicate_responses,
    parse_responses,
    get_rejected_responses,
)
from forecast_lake.operators.continents import add_first_continent
from forecast_lake.operators.history import INSTANT_KEY, get_latest_forecasts
from forecast_lake.operators.partitions import override_scan_splits
from forecast_lake.operators.payload_shapes import WIDE
from forecast_lake.operators.payloads import explode_wide
from forecast_lake.operators.rows import aggregate_in_ranges, collect_distinct_dates
from forecast_lake.sinks.tables import DailyTable, publish, write_csv
from forecast_lake.sources.lake import read_table
from forecast_lake.workspace import materialize, new_temp_path

CURRENT_FORECAST = schemas.concat(
    schemas.STORED_FORECAST, schemas.columns(run_date=schemas.DATE, action=schemas.TEXT)
)


def merge_forecasts(table: DailyTable, updates: DataFrame) -> None:
    """Upsert flattened responses in one commit that rewrites only the affected date partitions.

    Keeps the row with the latest ``run_date`` per city and forecast time. Ties prefer an incoming row over the
    existing one, then the later response, then the later entry.
    """
    affected_dates = collect_distinct_dates(updates, "date")
    values = F.struct(*schemas.WIDE_VALUES.names, "run_date", "is_change")
    incoming = updates.select(
        *schemas.STORED_FORECAST.names, "run_date", "response_id", "pos"
    )
    candidates = incoming.withColumn("is_change", F.lit(True)).unionByName(
        table.read(affected_dates).withColumn("is_change", F.lit(False)),
        allowMissingColumns=True,
    )
    latest = candidates.groupBy(*INSTANT_KEY).agg(
        F.max_by(values, F.struct("run_date", "is_change", "response_id", "pos")).alias(
            "winner"
        ),
        F.bool_and("is_change").alias("is_new"),
    )
    action = "CASE WHEN is_new THEN 'inserted' WHEN winner.is_change THEN 'updated' ELSE 'kept' END AS action"
    table.replace_days(
        affected_dates, latest.selectExpr(*INSTANT_KEY, "winner.*", action)
    )


def upsert_current_forecast(
    spark: SparkSession, lake: str, out: str | None = None
) -> DataFrame:
    """Upsert the landed responses into a table of the latest forecast per city and forecast time.

    A new table is seeded with the latest forecasts in the history. Returns the table, whose ``action`` marks each
    row as ``inserted``, ``updated`` or ``kept``. Rejected responses go to ``<out>/rejects``.
    """
    out = out or new_temp_path(spark, "current-forecast")
    continent_lookup = read_table(spark, lake, "continent_by_code")
    table = DailyTable(spark, f"{out}/forecasts", CURRENT_FORECAST, "date")
    if not table.has_version(0):
        history = read_table(spark, lake, "forecast_history")
        seed_rows = get_latest_forecasts(
            history, *schemas.WIDE_VALUES.names
        ).withColumn("action", F.lit("kept"))
        table.replace_days(collect_distinct_dates(history, "date"), seed_rows)

    responses = read_table(spark, lake, "forecast_responses").drop(
        "cnt", "fetched_at", "error"
    )
    validated = materialize(
        deduplicate_responses(parse_responses(responses, WIDE)), "answers"
    )
    publish(get_rejected_responses(validated), f"{out}/rejects")
    merge_forecasts(table, explode_wide(validated, continent_lookup))
    return table.read()


def compact_rows(history: DataFrame) -> DataFrame:
    """Deduplicate by run and forecast values, keeping the lowest ``row_id`` and the row count as ``copies``.

    The result is range-partitioned by forecast date, so it can be written by date without another shuffle.
    """
    keys = ["run_id", *schemas.STORED_FORECAST.names]
    min_row_id = F.min("row_id").alias("row_id")
    copies = F.count("*").alias("copies")
    deduplicated = aggregate_in_ranges(
        history, keys, ["date", "run_id"], min_row_id, copies
    )
    return deduplicated.select("row_id", *keys, "copies")


def compact_history(
    spark: SparkSession, lake: str, out: str | None = None
) -> DataFrame:
    """Rewrite the history by forecast date, removing duplicates from replayed loads and same-name cities.

    Rows are duplicates if they match on run and all forecast values; forecasts from different runs are all kept.
    The table is published only if the sum of ``copies`` equals the history's row count.
    """
    out = out or new_temp_path(spark, "compact")
    history = read_table(spark, lake, "forecast_history")
    row_count = history.count()

    def validate_row_count(written: DataFrame) -> None:
        copies = written.agg(F.sum("copies")).first()[0] or 0
        if copies != row_count:
            raise RuntimeError(
                f"the compacted table stands for {copies} rows, but the history has {row_count}"
            )

    with override_scan_splits(spark, row_count):
        return publish(
            compact_rows(history),
            f"{out}/forecasts",
            partition_by="date",
            audit=validate_row_count,
        )


def retag_continents(
    spark: SparkSession, lake: str, out: str | None = None
) -> DataFrame:
    """Rewrite the history with the current continent lookup, and return the changed rows.

    Continents are assigned at load time, so lookup corrections must be backfilled into existing rows.
    The full corrected table is written to ``<out>/forecasts``.
    """
    out = out or new_temp_path(spark, "retag")
    history = read_table(spark, lake, "forecast_history").withColumnRenamed(
        "continent", "old_continent"
    )
    retagged = add_first_continent(
        history, read_table(spark, lake, "continent_by_code")
    )
    publish(retagged.select(*schemas.FORECAST_HISTORY.names), f"{out}/forecasts")
    changed = retagged.filter("NOT old_continent <=> continent")
    return changed.selectExpr(
        "row_id", "country", "old_continent", "continent AS new_continent"
    ).distinct()


def violated_rules() -> Column:
    """Return the comma-separated names of the data quality rules that a forecast row violates. Nulls pass."""
    rules = {
        "humidity": F.col("humidity").between(*weather.HUMIDITY_RANGE),
        "min_max": F.col("temp_min") <= F.col("temp_max"),
        "pop": F.col("pop").between(*weather.PROBABILITY_RANGE),
        "temperature": F.col("temperature").between(*weather.TEMPERATURE_RANGE),
        "winddirection": F.col("winddirection").between(*weather.DIRECTION_RANGE),
        "windspeed": F.col("windspeed") >= 0,
    }
    return F.concat_ws(
        ",", *(F.when(~is_valid, name) for name, is_valid in rules.items())
    )


def history_quarantine(
    spark: SparkSession, lake: str, out: str | None = None
) -> DataFrame:
    """Split the history into valid and quarantined rows using the data quality rules, and return the latter.

    This catches errors that type checks miss, such as a temperature in kelvin. ``reasons`` lists every violated
    rule. The two tables are written to ``<out>/clean`` and ``<out>/quarantine``.
    """
    out = out or new_temp_path(spark, "screen")
    validated = read_table(spark, lake, "forecast_history").withColumn(
        "reasons", violated_rules()
    )
    publish(validated.filter("reasons = ''").drop("reasons"), f"{out}/clean")
    quarantine = publish(validated.filter("reasons != ''"), f"{out}/quarantine")
    return quarantine.select("row_id", "run_id", "city", "reasons").distinct()


def export_by_continent(
    spark: SparkSession, lake: str, out: str | None = None
) -> DataFrame:
    """Export the history as CSV partitioned by continent, and return the rows read back from the output.

    The files keep their continent column, so each partition directory is self-contained.
    """
    out = out or new_temp_path(spark, "export")
    rows = read_table(spark, lake, "forecast_history").select(
        "row_id", *schemas.STORED_FORECAST.names
    )
    # Spark writes empty strings to the null partition. URL encoding escapes parentheses, so "(empty)" cannot collide.
    partition_value = F.when(F.col("continent") == "", "(empty)").otherwise(
        F.url_encode("continent")
    )
    export_rows = rows.withColumn("continent_folder", partition_value)
    return write_csv(export_rows, f"{out}/forecasts", "continent_folder").drop(
        "continent_folder"
    )
