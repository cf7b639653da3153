"""Compute sequential IDs and prefix sums without sorting a whole table or key group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecast_lake.workspace import materialize

# ``monotonically_increasing_id`` stores the row index in this many low bits, with the partition ID above them.
_ROW_BITS = 33


def get_next_id(df: DataFrame, id_col: str) -> int:
    """Return the maximum ID in ``id_col`` plus one, or 0 if there are no IDs."""
    return df.agg(F.coalesce(F.max(id_col) + 1, F.lit(0))).first()[0]


def add_sequential_ids(df: DataFrame, id_col: str, first: int = 0) -> DataFrame:
    """Assign consecutive IDs starting at ``first``, in no particular row order.

    The rows are materialized first, so the IDs stay stable when the result is re-evaluated.
    """
    with_ids = materialize(
        df.withColumn(id_col, F.monotonically_increasing_id()), "numbered"
    )
    with_ids = with_ids.withColumn("task", F.shiftright(id_col, _ROW_BITS))
    # There is one row per write task, which keeps both the unpartitioned window and the broadcast small.
    preceding_count = F.sum("count").over(Window.orderBy("task")) - F.col("count")
    offsets = F.broadcast(
        with_ids.groupBy("task")
        .count()
        .select("task", (preceding_count + first).alias("start"))
    )
    sequential_id = F.col("start") + F.col(id_col) % 2**_ROW_BITS
    return (
        with_ids.join(offsets, "task")
        .withColumn(id_col, sequential_id)
        .drop("task", "start")
    )


def add_exclusive_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    block_col: str,
    order_col: str,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over the preceding rows with the same ``keys``.

    Rows are ordered by ``block_col``, then ``order_col``. Each block is sorted separately, and ``df``
    is scanned twice.
    """
    block_totals = df.groupBy(*keys, block_col).agg(F.sum(value).alias(output_col))
    block_offsets = block_totals.withColumn(
        output_col,
        F.sum(output_col).over(Window.partitionBy(*keys).orderBy(block_col))
        - F.col(output_col),
    )
    sum_within_block = (
        F.sum(value).over(Window.partitionBy(*keys, block_col).orderBy(order_col))
        - value
    )
    return df.join(block_offsets, [*keys, block_col]).withColumn(
        output_col, F.col(output_col) + sum_within_block
    )
