"""Read large CSV files in parallel by byte range, even when they contain multiline fields.

Whether a line feed ends a record depends on the number of quotes before it. The first pass counts the quotes
in each block and finds its record boundaries for both even and odd starting quote parity. A running sum of these
counts selects the actual parity, which splits the file into ranges of complete records and numbers them.
The second pass reads each range for Spark to parse. Only offsets and counts are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecast_lake.functions.csv_bytes import (
    BLOCK_SCHEMA,
    CHUNK_SCHEMA,
    count_in_blocks,
    read_pieces,
)

# Each task holds one block in memory and yields it to Spark in chunks.
MAX_BLOCK_BYTES = 64 * 1024 * 1024
PIECE_BYTES = 512 * 1024


def read_in_ranges(files: DataFrame, total_bytes: int) -> DataFrame:
    """Read files, given by ``file_id`` (URI) and ``size``, into chunks with ``content`` and ``records_before``."""
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    block_bytes = min(
        max(math.ceil(total_bytes / parallelism), PIECE_BYTES), MAX_BLOCK_BYTES
    )
    num_tasks = math.ceil(total_bytes / block_bytes)
    blocks_df = files.selectExpr(
        "file_id", "size", f"explode(sequence(0L, size - 1, {block_bytes}L)) AS start"
    )
    blocks_df = blocks_df.withColumn(
        "end", F.least(F.col("start") + block_bytes, "size")
    )
    ranges_df = _record_ranges(
        _in_tasks(blocks_df, num_tasks, count_in_blocks, BLOCK_SCHEMA)
    )
    chunks_df = _in_tasks(
        ranges_df,
        num_tasks,
        partial(read_pieces, piece_bytes=PIECE_BYTES),
        CHUNK_SCHEMA,
    )
    return chunks_df.withColumn("content", F.col("content").cast("string"))


def _in_tasks(rows: DataFrame, tasks: int, work: Callable, columns: str) -> DataFrame:
    schema = StructType.fromDDL(columns)
    return rows.repartition(tasks).mapInArrow(
        partial(work, schema=to_arrow_schema(schema)), schema
    )


def _record_ranges(blocks_df: DataFrame) -> DataFrame:
    """Return the byte range of the records that end in each block.

    The per-file window holds only one small row per block.
    """
    file_window = Window.partitionBy("file_id")
    preceding_window = file_window.orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    record_ends = F.when(
        F.sum("quotes").over(preceding_window) % 2 == 1, F.col("odd")
    ).otherwise(F.col("even"))
    header_end = F.coalesce(F.min("ends.first_end").over(file_window), "size")
    ranges_df = blocks_df.withColumn("ends", record_ends).select(
        "file_id",
        header_end.alias("header_end"),
        F.greatest(F.max("ends.last_end").over(preceding_window), header_end).alias(
            "start"
        ),
        F.expr("IF(end = size, size, ends.last_end) AS end"),
        F.greatest(F.sum("ends.records").over(preceding_window) - 1, F.lit(0)).alias(
            "records_before"
        ),
        F.expr("end = size AS is_last"),
    )
    # Keep one range for a file with no records, so its header is still read.
    return ranges_df.filter("end > start OR is_last AND start = header_end").drop(
        "is_last"
    )
