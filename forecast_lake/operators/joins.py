"""Join strategies selected by input size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecast_lake.operators.bloom import BloomFilter
from forecast_lake.operators.rows import unique_column_name
from forecast_lake.operators.sizes import (
    bucket_count,
    estimated_bytes,
    shuffle_partitions,
)
from forecast_lake.workspace import materialize

MAX_BROADCAST_BYTES = 8 * 1024 * 1024
MAX_BROADCAST_KEYS = 2_000_000
NUM_SALTS = 256
ROWS_PER_SALT = 256
MAX_HOT_KEYS = 100_000


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether the files backing ``table`` are small enough to broadcast."""
    return estimated_bytes(table) <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Hint a broadcast join if the files backing ``table`` are small, otherwise a sort-merge join."""
    return (
        F.broadcast(table) if is_broadcastable(table) else hint_sort_merge_join(table)
    )


def hint_sort_merge_join(table: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to ``table``.

    Spark estimates table size from file size, and bodies compress about 30x, so without the hint it would
    broadcast hundreds of megabytes of pages.
    """
    return table.hint("merge")


def join_landed(
    requests: DataFrame, landed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join ``landed`` onto ``requests``, repartitioning ``requests`` to match if ``landed`` is bucketed.

    Spark would otherwise shuffle the bucketed side instead of reducing the other side's partition count.
    """
    if num_buckets := bucket_count(landed):
        requests = requests.repartition(num_buckets, *keys)
    return requests.join(hint_sort_merge_join(landed), list(keys), "left")


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows that cannot match ``keys_df`` at scan time, before an exact join on ``keys``.

    A range filter on the first key enables Parquet file skipping. Up to ``MAX_BROADCAST_KEYS`` keys are
    broadcast as 8-byte hashes; larger sets use a size-capped Bloom filter. If that filter would be
    saturated, the remaining filtering is left to the join.
    """
    count, min_key, max_key = keys_df.agg(
        F.count("*"), F.min(keys[0]), F.max(keys[0])
    ).first()
    probe = _build_hash_probe(keys_df.select(F.xxhash64(*keys)), count)
    # Spark pushes a semi-join below the projection of nested fields, which defeats nested column pruning.
    how = (
        "inner"
        if any(isinstance(field.dataType, StructType) for field in rows.schema)
        else "left_semi"
    )
    return probe(
        rows.filter(F.col(keys[0]).between(min_key, max_key)), F.xxhash64(*keys), how
    )


def split_by_keys(
    rows: DataFrame, key: Column | str, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may be in ``keys_df`` (materialized, single-column) and the rest.

    Neither output is shuffled, so wide rows with no match can bypass a join. Each output scans ``rows``.
    """
    probe = _build_hash_probe(keys_df.select(F.xxhash64(keys_df[0])), keys_df.count())
    return probe(rows, F.xxhash64(key), "left_semi"), probe(
        rows, F.xxhash64(key), "left_anti"
    )


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, shuffling only potential duplicates. Intended for wide rows with few duplicates."""
    duplicate_keys = materialize(
        rows.groupBy(key).count().filter("count > 1").select(key), "repeated"
    )
    potential_duplicates, unique_rows = split_by_keys(rows, key, duplicate_keys)
    return unique_rows.union(potential_duplicates.dropDuplicates([key]))


def _build_hash_probe(
    hashes: DataFrame, count: int
) -> Callable[[DataFrame, Column, str], DataFrame]:
    """Return a function that semi- or anti-joins rows against ``count`` hashes.

    Matching may give false positives but never false negatives. An ``inner`` join behaves like a semi-join.
    """

    def probe_exact(rows: DataFrame, key_hash: Column, how: str) -> DataFrame:
        if how == "inner":
            # An IN subquery tolerates duplicate hashes and is only rewritten to a join after column pruning.
            return rows.filter(key_hash.isin(F.broadcast(hashes)))
        hash_col = unique_column_name(rows, "wanted")
        return rows.join(
            F.broadcast(hashes.toDF(hash_col)), key_hash == F.col(hash_col), how
        )

    def match_all(rows: DataFrame, key_hash: Column, how: str) -> DataFrame:
        return rows.filter(F.lit(how != "left_anti"))

    if count <= MAX_BROADCAST_KEYS:
        return probe_exact
    hashes = hashes.toDF("hash")
    bloom = BloomFilter.of(
        hashes, hashes.agg(F.approx_count_distinct("hash")).first()[0]
    )
    return bloom.probe if bloom else match_all


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Inner-join ``rows`` to ``lookup`` (one row per key), salting each key by the hash of ``spread_by``.

    ``lookup`` is replicated only for the salts that occur, so keys with few rows cost no more than in
    a plain join. ``rows`` is scanned twice.
    """
    salted_rows = rows.withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALTS))
    )
    replicated_lookup = (
        salted_rows.select(*keys, "salt").distinct().join(lookup, list(keys))
    )
    return salted_rows.join(replicated_lookup, [*keys, "salt"]).drop("salt")


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join ``rows`` to ``lookup`` (a few rows per key), salting only the hot keys.

    Each hot key gets salts in proportion to its row count, and ``lookup`` is replicated per salt. Salt counts for
    the ``MAX_HOT_KEYS`` most frequent keys are broadcast; any other key has under ``1 / MAX_HOT_KEYS`` of the rows
    and is joined unsalted. ``counts`` can supply a precomputed row ``count`` per key, or per subset of the key
    columns; otherwise ``rows`` is scanned twice.
    """
    counts = rows.groupBy(*keys).count() if counts is None else counts
    hot_key_cols = [key for key in keys if key in counts.columns]
    salt_col = unique_column_name(rows, "salt")
    salts_per_hot_key = F.least(
        F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(shuffle_partitions(rows))
    )
    hot_key_counts = (
        counts.filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), *hot_key_cols)
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = F.broadcast(
        hot_key_counts.select(*hot_key_cols, salts_per_hot_key.alias(salt_col))
    )
    num_salts = F.coalesce(salt_col, F.lit(1))
    salted_rows = rows.join(hot_keys, hot_key_cols, "left").withColumn(
        salt_col, F.pmod(F.xxhash64(spread_by), num_salts)
    )
    replicated_lookup = lookup.join(hot_keys, hot_key_cols, "left").withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [*keys, salt_col], how).drop(salt_col)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Inner-join ``rows`` to a materialized ``lookup``: broadcast it if small, otherwise use :func:`skew_join`."""
    if is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), list(keys))
    return skew_join(rows, lookup, keys, spread_by)


def semi_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` exists in ``other``."""
    return rows.join(_materialize_distinct_keys(other, key), key, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` does not exist in ``other``."""
    return rows.join(_materialize_distinct_keys(other, key), key, "left_anti")


def _materialize_distinct_keys(table: DataFrame, key: str) -> DataFrame:
    """Materialize the distinct keys so that the broadcast decision uses their actual size.

    Spark would otherwise start shuffling the large side before it knows the key set is small. Materializing
    also enables skew join optimisation, which Spark cannot apply to a join directly on top of an aggregation.
    """
    return broadcast_if_small(materialize(table.select(key).distinct(), "keys"))
