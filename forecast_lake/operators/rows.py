"""General-purpose row operators that handle skewed keys."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows are repeated within one task up to this count; larger counts are split across tasks.
_MAX_LOCAL_REPEATS = 100
_MAX_SPLITS = 4096

# Target rows per range partition, and the minimum when adding partitions to use idle cores.
_ROWS_PER_RANGE = 250_000
_MIN_ROWS_PER_RANGE = 25_000
# Hash buckets per partition for skew detection. At most one in this many can exceed the average partition size.
_SLOTS_PER_RANGE = 64


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    Uses an aggregation, so hot keys are reduced before the shuffle. Every column of ``rows`` passes
    through the aggregation, so select only the required columns first.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by))
    return rows.groupBy(*keys).agg(latest.alias("winner")).select(*keys, "winner.*")


def get_top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows per key, with a 1-based row number in ``position``.

    Spark applies the window group limit on both sides of the shuffle, so no task receives all rows of a hot key.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("position", position).filter(F.col("position") <= count)


def aggregate_in_ranges(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggs: Column
) -> DataFrame:
    """Compute ``rows.groupBy(*keys).agg(*aggs)`` with bounded partition sizes for wide, high-cardinality keys.

    For such keys, Spark's map-side partial aggregation would hold each input split in memory, uncompressed.
    Instead, rows are range-partitioned first, with the partition count derived from the row count. Ranges use the
    keys in ``order_by``, then a hash of all keys, so each task gets few ``order_by`` values and skewed ones are split.

    Only keys in hash buckets larger than an average partition are aggregated before the shuffle, so no task receives
    all rows of a hot key. ``rows`` is counted eagerly and scanned several times, so it should be materialized.
    """
    row_count = rows.count()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_ranges = max(
        1,
        math.ceil(row_count / _ROWS_PER_RANGE),
        min(cores, row_count // _MIN_ROWS_PER_RANGE),
    )
    hash_col = unique_column_name(rows, "key_hash")
    hashed = rows.withColumn(hash_col, F.xxhash64(*keys))

    bucket = F.pmod(hash_col, F.lit(num_ranges * _SLOTS_PER_RANGE))
    hot_buckets = [
        row[0]
        for row in hashed.groupBy(bucket)
        .count()
        .filter(F.col("count") > row_count / num_ranges)
        .collect()
    ]
    partitioned = hashed.filter(~bucket.isin(hot_buckets)).repartitionByRange(
        num_ranges, *order_by, hash_col
    )
    subsets = (
        [partitioned, hashed.filter(bucket.isin(hot_buckets))]
        if hot_buckets
        else [partitioned]
    )
    return union_by_name(
        subset.groupBy(*keys, hash_col).agg(*aggs) for subset in subsets
    ).drop(hash_col)


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``.

    ``rows`` is scanned twice, so it should be materialized.
    """
    count = F.col(count_col)
    num_splits = F.least(F.ceil(count / _MAX_LOCAL_REPEATS), F.lit(_MAX_SPLITS))
    split_rows = (
        rows.filter(count > _MAX_LOCAL_REPEATS)
        .withColumn("shares", num_splits)
        .withColumn("share", F.explode(F.expr("sequence(0, shares - 1)")))
        .withColumn(count_col, F.expr(f"({count_col} + share) DIV shares"))
        .drop("shares", "share")
        .repartition(rows.sparkSession.sparkContext.defaultParallelism)
    )
    balanced = rows.filter(count <= _MAX_LOCAL_REPEATS).unionByName(split_rows)
    return balanced.withColumn(
        count_col, F.explode(F.array_repeat(F.lit(True), count.cast("int")))
    ).drop(count_col)


def with_pushdown_barrier(*columns: Column | str) -> Column:
    """Wrap expensive columns in a generator so that downstream filters do not recompute them.

    Predicate pushdown inlines the projected expressions that a filter references, which repeats any
    parsing for each reference. Spark does not inline generator output, even for a single-row generator.
    """
    return F.inline(F.array(F.struct(*columns)))


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``, ignoring case."""
    existing_names = set(map(str.lower, rows.columns))
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def add_column_if_missing(rows: DataFrame, name: str, value: object) -> DataFrame:
    """Add a constant column if it does not already exist. Nulls in an existing column are not filled."""
    return rows if name in rows.columns else rows.withColumn(name, F.lit(value))


def collect_distinct_dates(rows: DataFrame, day: Column | str) -> list[dt.date]:
    """Collect the sorted distinct dates in ``rows``. The result is bounded by the date range, not the row count."""
    return sorted(row[0] for row in rows.select(day).distinct().collect())
