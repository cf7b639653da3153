"""Assign documents to shards, stratified by source so that each shard has the corpus's source distribution.

Rows are shuffled by a seeded hash and ranked within their source. Row ``r`` of a source with ``n`` rows
gets the fractional rank ``(r + phase) / n``, so sorting all rows by it interleaves the sources in
proportion, and any contiguous range has the overall distribution. Shards are equal-sized ranges.

Neither ranking sorts a whole source in one task: rows are sorted within small buckets, and each bucket's
offset is computed from cumulative row counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecast_lake.operators.joins import broadcast_if_small
from forecast_lake.operators.rows import unique_column_name
from forecast_lake.operators.sizes import shuffle_partitions
from forecast_lake.workspace import materialize

_SLICES_PER_PARTITION = 16
_MAX_SLICES = 2**20


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = 0,
    source_col: str = "source",
    content: str = "text",
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its consecutive ``slot`` within the shard.

    Shard row counts differ by at most one. The result depends only on the rows and the ``seed``,
    not on the input partitioning. Null is treated as its own source. Rows with a duplicate or null
    ``doc_id`` are distinguished by the ``content`` column; duplicate rows each get a slot. Identical
    texts are not co-located. With fewer rows than shards, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    num_slices = min(_SLICES_PER_PARTITION * shuffle_partitions(docs), _MAX_SLICES)
    (
        random_col,
        cell_col,
        cell_stats_col,
        fraction_col,
        band_col,
        band_stats_col,
        position_col,
    ) = (
        unique_column_name(docs, name)
        for name in ("draw", "cell", "counted", "fraction", "band", "start", "position")
    )
    bucketed_df = docs.withColumn(
        random_col, _hash_to_uniform(seed, "doc_id", content)
    ).withColumn(
        cell_col,
        F.struct(
            F.col(source_col).alias("source"),
            F.floor(F.col(random_col) * num_slices).alias("slice"),
        ),
    )
    cell_counts = materialize(
        _count_cells(bucketed_df.select(F.col(cell_col).alias("cell"))), "source-slices"
    )
    band_counts = materialize(
        _count_bands(cell_counts, seed, num_slices), "order-slices"
    )

    cell_offsets = broadcast_if_small(cell_counts).select(
        F.col("cell").alias(cell_col), F.struct("before", "total").alias(cell_stats_col)
    )
    rank_in_cell = (
        F.row_number().over(Window.partitionBy(cell_col).orderBy(random_col, "doc_id"))
        - 1
    )
    rank = F.col(cell_stats_col)["before"] + rank_in_cell
    ranked_df = (
        bucketed_df.join(cell_offsets, cell_col)
        .withColumn(
            fraction_col,
            _fractional_rank(
                rank, F.col(cell_stats_col)["total"], F.col(cell_col)["source"], seed
            ),
        )
        .withColumn(band_col, F.floor(F.col(fraction_col) * num_slices))
    )

    band_offsets = broadcast_if_small(band_counts).select(
        F.col("band").alias(band_col), F.struct("before", "total").alias(band_stats_col)
    )
    rank_in_band = (
        F.row_number().over(
            Window.partitionBy(band_col).orderBy(
                fraction_col, cell_col, random_col, "doc_id"
            )
        )
        - 1
    )
    shard_expr = f"{position_col} * {num_shards} DIV {band_stats_col}.total"
    shard_start_expr = (
        f"(({shard_expr}) * {band_stats_col}.total + {num_shards - 1}) DIV {num_shards}"
    )
    return (
        ranked_df.join(band_offsets, band_col)
        .withColumn(position_col, F.col(band_stats_col)["before"] + rank_in_band)
        .withColumns(
            {
                "shard": F.expr(shard_expr).cast("int"),
                "slot": F.expr(f"{position_col} - {shard_start_expr}"),
            }
        )
        .drop(
            random_col,
            cell_col,
            cell_stats_col,
            fraction_col,
            band_col,
            band_stats_col,
            position_col,
        )
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new ``path``, partitioned into ``shard=<n>`` directories.

    A large shard is written by several tasks. Reading its files in name order yields the rows in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(path, partitionBy="shard")


def _hash_to_uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(2**53)


def _fractional_rank(rank: Column, total: Column, source: Column, seed: int) -> Column:
    # Without a per-source phase offset, all single-row sources would land in the middle shard.
    return (rank + _hash_to_uniform(seed, source)) / total


def _count_cells(df: DataFrame) -> DataFrame:
    """Compute the row ``count``, offset (``before``) and source ``total`` for each (source, slice) cell."""
    source_window = Window.partitionBy("cell.source")
    running_count = F.sum("count").over(source_window.orderBy("cell.slice"))
    totals = {
        "before": running_count - F.col("count"),
        "total": F.sum("count").over(source_window),
    }
    return df.groupBy("cell").count().withColumns(totals)


def _count_bands(cell_counts: DataFrame, seed: int, num_slices: int) -> DataFrame:
    """Compute the offset (``before``) and overall row ``total`` for each band of the interleaved order.

    Fractional ranks are derived from the counts, so no documents are read. The global window has one row per band.
    """
    rank = F.explode(F.expr("sequence(before, before + count - 1)")).alias("rank")
    ranks = cell_counts.repartition(shuffle_partitions(cell_counts), "cell").select(
        "cell.source", "total", rank
    )
    band = F.floor(
        _fractional_rank(F.col("rank"), F.col("total"), F.col("source"), seed)
        * num_slices
    ).alias("band")
    running_count = F.sum("count").over(Window.orderBy("band"))
    totals = {
        "before": running_count - F.col("count"),
        "total": F.sum("count").over(Window.partitionBy()),
    }
    return ranks.groupBy(band).count().withColumns(totals)
