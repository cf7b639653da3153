"""A Bloom filter built by aggregation and probed with a broadcast join, entirely in the JVM.

This is a split-block filter (Putze, Sanders and Singler, 2007): each key maps to one block of eight 64-bit words
and sets one bit per word. The filter is stored as a table with one row per block. It is built with a ``bit_or`` per
block, which is partially aggregated before the shuffle, and each probe is a single lookup. The false positive
rate is about 0.1% at 16 bits per key and 3% at 8 bits per key.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecast_lake.operators.rows import unique_column_name
from forecast_lake.workspace import materialize

MAX_FILTER_BYTES = 128 * 1024 * 1024
BITS_PER_KEY = 16
# With fewer bits, the false positive rate would exceed one third.
MIN_BITS_PER_KEY = 4

_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK


@dataclass(frozen=True)
class BloomFilter:
    """A split-block Bloom filter. ``blocks`` is the block count; the materialized ``table`` holds non-empty blocks."""

    blocks: int
    table: DataFrame

    @classmethod
    def of(cls, hashes: DataFrame, distinct_count: int) -> BloomFilter | None:
        """Build a filter from a column of 64-bit hashes, sized for about ``distinct_count`` distinct values.

        The size is capped at ``MAX_FILTER_BYTES``. Returns None if that is too small for a useful filter.
        """
        if distinct_count * MIN_BITS_PER_KEY > 8 * MAX_FILTER_BYTES:
            return None
        num_blocks = max(
            min(math.ceil(distinct_count * BITS_PER_KEY / 8), MAX_FILTER_BYTES)
            // _BLOCK_BYTES,
            1,
        )
        key_hash = hashes[0]
        words = (
            F.bit_or(_bit_mask(key_hash, word)).alias(f"word{word}")
            for word in range(_WORDS_PER_BLOCK)
        )
        return cls(
            num_blocks,
            materialize(
                hashes.groupBy(F.pmod(key_hash, num_blocks).alias("block")).agg(*words),
                "bloom",
            ),
        )

    @property
    def size_bytes(self) -> int:
        return self.blocks * _BLOCK_BYTES

    def probe(
        self, rows: DataFrame, key_hash: Column, how: str = "left_semi"
    ) -> DataFrame:
        """Return rows whose hash may be in the filter, or the rest with ``left_anti``. Does not shuffle ``rows``."""
        block_col = unique_column_name(rows, "filter")
        block = F.col(block_col)
        all_bits_set = reduce(
            and_,
            (
                block[f"word{word}"].bitwiseAND(_bit_mask(key_hash, word)) != 0
                for word in range(_WORDS_PER_BLOCK)
            ),
        )
        blocks = F.broadcast(self.table.select(F.struct("*").alias(block_col)))
        return rows.join(
            blocks,
            (F.pmod(key_hash, self.blocks) == block["block"]) & all_bits_set,
            how,
        ).drop(block_col)


def _bit_mask(key_hash: Column, word: int) -> Column:
    position = F.shiftright(F.xxhash64(key_hash), 6 * word).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
