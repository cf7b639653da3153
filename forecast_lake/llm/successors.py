"""Pair each document with its successor, for example to compare consecutive versions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecast_lake.llm.expressions import text_or_empty
from forecast_lake.operators.sizes import source_bytes

# Ranges are much smaller than a task to balance the load. They grow only to cap their count near MAX_RANGES.
RANGE_BYTES = 256 * 1024
MAX_RANGES = 2**20

_SAMPLES_PER_RANGE = 4
_BYTES_PER_ROW = 32
_ASSUMED_COMPRESSION = 4


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and the ``next_text`` by ascending ID, wrapping from the last row to the first.

    IDs are split into ranges of similar byte size, and each range gets a copy of the next range's first document,
    so texts are shuffled once and sorted only within a range. Null texts become empty and null IDs sort first.
    Rows with the same ID are ordered by text, and empty input yields empty output.
    """
    keyed_df = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        F.coalesce("doc_id", F.lit(-(2**63))).alias("place"),
    )
    broadcast_boundaries = docs.sparkSession.sparkContext.broadcast(
        _estimate_range_boundaries(keyed_df)
    )

    def assign_ranges(sort_keys: pa.Array) -> pa.Array:
        boundaries = broadcast_boundaries.value
        range_ids = np.searchsorted(boundaries, sort_keys.to_numpy(), "right") - 1
        previous_range_ids = pa.array(
            (range_ids - 1) % len(boundaries),
            mask=boundaries[range_ids] != sort_keys.to_numpy(),
        )
        return pa.StructArray.from_arrays(
            [pa.array(range_ids), previous_range_ids], ["own", "previous"]
        )

    bucketed_df = keyed_df.withColumn(
        "of", F.arrow_udf(assign_ranges, "own bigint, previous bigint")("place")
    )
    exploded_df = bucketed_df.selectExpr(
        *keyed_df.columns, "posexplode(array(of.own, of.previous)) AS (is_copy, range)"
    )
    next_text = F.lead("text").over(
        Window.partitionBy("range").orderBy("is_copy", "place", "text")
    )
    paired_df = exploded_df.dropna(subset="range").withColumn("next_text", next_text)
    return paired_df.filter("is_copy = 0").select("doc_id", "text", "next_text")


def _estimate_range_boundaries(df: DataFrame) -> np.ndarray:
    """Return the minimum sort key and the quantiles of a sample weighted by row size in bytes."""
    range_bytes = max(RANGE_BYTES, _ASSUMED_COMPRESSION * source_bytes(df) / MAX_RANGES)
    sample_probability = (F.octet_length("text") + _BYTES_PER_ROW) / (
        range_bytes / _SAMPLES_PER_RANGE
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64("place"), 11) / float(2**53)
    sampled_keys = (
        df.filter(uniform_hash < sample_probability).select("place").distinct()
    )
    min_key = df.agg(F.min("place")).dropna().toArrow()[0].to_numpy()
    return np.union1d(
        min_key,
        np.sort(sampled_keys.toArrow()["place"].to_numpy())[::_SAMPLES_PER_RANGE],
    )
