"""Transform tasks that reshape staged CSV files. Values pass through as strings, without validation or trimming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecast_lake.operators.continents import (
    ABSENT_CONTINENT,
    ROUTES,
    join_continent_by_code,
)
from forecast_lake.operators.joins import broadcast_if_small, salted_join
from forecast_lake.operators.records import bind_by_name, header_fields, missing_columns
from forecast_lake.operators.rejects import to_rejects
from forecast_lake.operators.rows import get_latest_per_key
from forecast_lake.schemas import BASIC_FORECAST, CONTINENT_FORECAST, WIDE_FORECAST
from forecast_lake.sinks.tables import publish, write_csv
from forecast_lake.sources.lake import read_staged, read_table
from forecast_lake.workspace import materialize, new_temp_path

# Header name of the last column in the continent files.
CONTINENT_HEADER = "Continent"


def _read_extracted_records(
    spark: SparkSession, lake: str, required_columns: Sequence[str], out: str
) -> DataFrame:
    """Read records from the extracted files that have all ``required_columns``. Report other files as rejects."""
    files = read_staged(spark, lake, "extract10")
    headers = files.withColumn(
        "lacking", missing_columns(required_columns, header_fields())
    )
    rejected_files = headers.filter("NOT array_size(lacking) <=> 0")
    reason = "coalesce(concat('missing_column: ', array_join(lacking, ', ')), 'blank')"
    publish(
        to_rejects(rejected_files, "file", "file_name", "file_id", reason),
        f"{out}/rejects",
    )
    records = bind_by_name(files.select("file_id", "content"), required_columns)
    return records.filter("record_no IS NOT NULL AND NOT problem <=> 'missing_column'")


def transform_basic_columns(
    spark: SparkSession, lake: str, out: str | None = None
) -> DataFrame:
    """Select the seven columns of the basic table from the extracted forecast files.

    Columns are matched by header name. A file that is blank or missing a column produces no rows and is reported in
    ``<out>/rejects``. Returns the rows read back from the output.
    """
    out = out or new_temp_path(spark, "transform")
    records = _read_extracted_records(spark, lake, BASIC_FORECAST.names, out)
    return write_csv(
        records.select("file_id", *BASIC_FORECAST.names), f"{out}/forecasts"
    )


def transform_add_continent(
    spark: SparkSession, lake: str, out: str | None = None
) -> DataFrame:
    """Left-join the extracted forecast files to the continent lookup on country code, keeping nine columns.

    A record appears once per matching lookup row, or once without a continent if unmatched. A file that is blank or
    missing a column is reported in ``<out>/rejects``. Returns the rows read back from the output.
    """
    out = out or new_temp_path(spark, "transform")
    continent_lookup = read_table(spark, lake, "continent_by_code")
    records = _read_extracted_records(
        spark, lake, [*BASIC_FORECAST.names, "country"], out
    )
    rows = join_continent_by_code(records, continent_lookup).select(
        "file_id", *CONTINENT_FORECAST.names
    )
    return write_csv(rows, f"{out}/forecasts")


def merge_continent_files(
    spark: SparkSession, lake: str, out: str | None = None
) -> DataFrame:
    """Union the latest versions of each run's six continent files by column name.

    A run with a missing file produces no rows. If none of a run's files has a continent column, all its
    rows default to ``Unknown``. Both checks use only the headers, before any record is read.
    """
    out = out or new_temp_path(spark, "merge")
    files = read_staged(spark, lake, "branch28")
    has_continent = F.array_contains(header_fields(), CONTINENT_HEADER).alias(
        "has_continent"
    )
    headers = files.select("run_id", "file_name", "file_id", has_continent)
    latest_files = materialize(
        get_latest_per_key(headers, ["run_id", "file_name"], ["file_id"]),
        "branch-files",
    )
    runs = latest_files.groupBy("run_id").agg(
        (F.count("*") >= len(ROUTES)).alias("complete"),
        F.when(~F.bool_or("has_continent"), ABSENT_CONTINENT).alias(
            "default_continent"
        ),
    )

    blank_files = to_rejects(
        latest_files.filter("has_continent IS NULL"),
        "file",
        "file_name",
        "file_id",
        "'blank'",
    )
    incomplete_runs = to_rejects(
        runs.filter("NOT complete"), "run", "NULL", "NULL", "'incomplete'"
    )
    publish(blank_files.unionByName(incomplete_runs), f"{out}/rejects")

    files_to_merge = salted_join(
        latest_files, runs.filter("complete"), ["run_id"], spread_by="file_id"
    )
    files_to_merge = materialize(
        files_to_merge.select("file_id", "run_id", "default_continent"), "merged-files"
    )
    contents = files.select("file_id", "content").join(
        broadcast_if_small(files_to_merge), "file_id"
    )
    other_columns = [name for name in WIDE_FORECAST.names if name != "continent"]
    records = bind_by_name(contents, [*other_columns, CONTINENT_HEADER]).filter(
        "record_no IS NOT NULL"
    )
    continent = F.coalesce(CONTINENT_HEADER, "default_continent").alias("continent")
    return write_csv(
        records.select("run_id", *other_columns, continent), f"{out}/forecasts"
    )
