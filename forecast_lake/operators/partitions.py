"""Rebalance partitions before expensive parsing and wide shuffles.

Spark sizes partitions by compressed bytes, a poor estimate of the uncompressed text size, and it cannot
split a row. These operators add a shuffle only when one of those limitations would leave cores idle.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession

from forecast_lake.operators.sizes import bucket_count, source_bytes
from forecast_lake.session import settings

# Minimum compressed input size that justifies a parsing task, and the size at which Spark creates a split itself.
_MIN_BYTES_TO_PARSE = 64 * 1024
_MIN_BYTES_OF_A_SPLIT = 4 * 1024 * 1024

_ROWS_PER_SPLIT = 500_000
_MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"


def override_scan_splits(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Temporarily size the scan splits for a table of ``row_count`` rows so each fits in task memory uncompressed.

    A task buffers all of its output for a shuffle with many partitions. Parquet row groups are never split.
    """
    current_min_splits = int(
        spark.conf.get(_MIN_SPLITS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )
    return settings(
        spark,
        _MIN_SPLITS_SETTING,
        str(max(current_min_splits, math.ceil(row_count / _ROWS_PER_SPLIT))),
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` if the source files are too small to use all cores. Larger input is returned unchanged."""
    num_partitions = _tasks_for_small_input(rows)
    return (
        rows.repartition(num_partitions)
        if num_partitions and num_partitions > 1
        else rows
    )


def explode_skewed(
    rows: DataFrame,
    explode: Callable[[DataFrame], DataFrame],
    is_oversized: Column,
    *keys: Column | str,
) -> DataFrame:
    """Apply ``explode`` to ``rows``, repartitioning the output of rows matching ``is_oversized`` by ``keys``.

    The output of all other rows is not shuffled, at the cost of a second scan of ``rows``.
    """
    if _tasks_for_small_input(rows):
        return repartition_if_small(explode(rows))
    non_skewed = explode(rows.filter(~is_oversized.eqNullSafe(True)))
    return non_skewed.unionByName(explode(rows.filter(is_oversized)).repartition(*keys))


def _tasks_for_small_input(rows: DataFrame) -> int | None:
    """Return the target task count, or None if the input is streaming, bucketed or large enough to use all cores."""
    if rows.isStreaming or bucket_count(rows):
        return None
    size_bytes = source_bytes(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        min(cores, max(1, size_bytes // _MIN_BYTES_TO_PARSE))
        if size_bytes < cores * _MIN_BYTES_OF_A_SPLIT
        else None
    )
