"""Optimize the storage layout of a lake's pages and responses for loading: pre-parsed and bucketed by request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecast_lake.operators.joins import broadcast_if_small, prefilter_by_keys
from forecast_lake.operators.partitions import repartition_if_small
from forecast_lake.operators.rows import union_by_name
from forecast_lake.operators.sizes import shuffle_partitions
from forecast_lake.sources.lake import (
    StorageOptions,
    LandedTable,
    read_table,
    set_origin,
)
from forecast_lake.workspace import new_temp_path, scratch_tables

# Table name -> (request kind, requested name column, attempt id column).
_TABLES = {
    "city_pages": ("page", "slug", "page_id"),
    "forecast_responses": ("forecast", "city", "response_id"),
}


def arrange_lake(
    spark: SparkSession, lake: str, out: str | None = None, buckets: int | None = None
) -> DataFrame:
    """Store pages and responses parsed, bucketed and sorted by request, and summarise each request's attempts.

    ``out`` becomes a drop-in replacement for ``lake`` in any job; its other tables are still read from
    ``lake``. Later calls append only newly landed attempts. ``buckets`` sets the bucket count of a new table
    and defaults to the number of shuffle partitions.

    Returns one row per ``kind``, run and ``request``, with the number of distinct ``attempts`` and the id and
    status of the latest. This aggregation needs no shuffle.
    """
    out = out or new_temp_path(spark, "arranged-lake")
    summaries = []
    set_origin(spark, out, lake)
    for name, (kind, request_col, id_col) in _TABLES.items():
        landed = read_table(spark, lake, name)
        is_new = LandedTable.open(spark, f"{out}/{name}.parquet") is None
        options = StorageOptions(
            parsed=True,
            buckets=buckets or (shuffle_partitions(landed) if is_new else None),
        )
        _append_new_attempts(
            LandedTable.of(spark, out, name, arrangement=options), landed, id_col
        )
        summary = (
            read_table(spark, out, name)
            .groupBy("run_id", request_col)
            .agg(
                F.count_distinct(id_col).alias("attempts"),
                F.max(id_col).alias("last_id"),
                F.max_by("status", id_col).alias("last_status"),
            )
        )
        summaries.append(
            summary.withColumnRenamed(request_col, "request").select(
                F.lit(kind).alias("kind"), "*"
            )
        )
    return union_by_name(summaries)


def _append_new_attempts(table: LandedTable, landed: DataFrame, id_col: str) -> None:
    """Append attempts missing from ``table``. New ids are found first so only their bodies are parsed and shuffled."""
    if not table.log.has(0):
        return table.append(repartition_if_small(landed))
    with scratch_tables(landed.sparkSession) as save_temp:
        new_ids = save_temp(
            landed.select(id_col).distinct().join(table.read(), id_col, "left_anti"),
            "fresh",
        )
        if not new_ids.isEmpty():
            table.append(
                prefilter_by_keys(landed, new_ids, [id_col]).join(
                    broadcast_if_small(new_ids), id_col, "left_semi"
                )
            )
