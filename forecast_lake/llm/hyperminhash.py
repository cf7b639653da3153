"""HyperMinHash sketches of shingle sets (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

Each shingle is hashed to one of 256 buckets. A bucket stores its minimum hash in a 16-bit register
with a float-like encoding: the leading-zero count plus one, then the ten bits after the first set bit.
An empty bucket is stored as 0.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_BUCKET_BITS = 8
BUCKETS = 1 << _BUCKET_BITS
MANTISSA_BITS = 10

# Number of low hash bits to compare. Values of this width are exactly representable as doubles.
_VALUE_BITS = 52
_EMPTY_BUCKET_VALUE = np.uint64(1 << _VALUE_BITS)
# Entry [r, b] is the r-th bucket probed to fill bucket b. Each column is an independent permutation of all buckets.
_DENSIFICATION_ORDER = np.argsort(
    np.random.RandomState(0).random_sample((BUCKETS, BUCKETS)), axis=0
).astype(np.uint8)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_sketches(hash_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one row of registers for each set of 64-bit hashes."""
    hashes = np.concatenate(hash_sets)
    register_indices = np.repeat(
        np.arange(len(hash_sets)) * BUCKETS, list(map(len, hash_sets))
    )
    register_indices += (hashes >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)
    min_hashes = np.full(len(hash_sets) * BUCKETS, _EMPTY_BUCKET_VALUE)
    np.minimum.at(
        min_hashes, register_indices, hashes & (_EMPTY_BUCKET_VALUE - np.uint64(1))
    )
    fraction, bit_length = np.frexp(min_hashes.astype(float))
    mantissa = (fraction * 2 ** (MANTISSA_BITS + 1)).astype(np.int32) % 2**MANTISSA_BITS
    return (
        ((_VALUE_BITS + 1 - bit_length) << MANTISSA_BITS | mantissa)
        .astype(np.uint16)
        .reshape(-1, BUCKETS)
    )


def compute_band_keys(registers: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Compute a 64-bit LSH key for each band of ``rows_per_band`` registers in each sketch.

    Small sets would otherwise match on their empty buckets, so each empty bucket is filled from a random
    non-empty one (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017).
    """
    tagged_registers = np.where(
        registers > 0, registers | np.arange(BUCKETS, dtype=np.uint32) << 16, 0
    ).ravel()
    densified = tagged_registers.copy()
    empty_indices = np.flatnonzero(
        (registers == 0) & registers.any(axis=1, keepdims=True)
    )
    for probe_buckets in _DENSIFICATION_ORDER:
        if not len(empty_indices):
            break
        bucket = empty_indices & (BUCKETS - 1)
        fill_values = densified[empty_indices] = tagged_registers[
            empty_indices - bucket + probe_buckets[bucket]
        ]
        empty_indices = empty_indices[fill_values == 0]

    num_bands = BUCKETS // rows_per_band
    keys = np.tile(
        np.arange(num_bands, dtype=np.uint64) << np.uint64(32), (len(registers), 1)
    )
    for row in range(rows_per_band):
        keys = (
            keys
            ^ densified.reshape(-1, BUCKETS)[:, row * num_bands : (row + 1) * num_bands]
        ) * _ODD_MULTIPLIER
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def leading_zero_probabilities(set_sizes: np.ndarray) -> np.ndarray:
    """For each set size, return the probability of each leading-zero count in a bucket's minimum hash."""
    hash_cdf = 0.5 ** np.arange(_VALUE_BITS + 1) / BUCKETS
    return np.diff(np.exp(np.multiply.outer(set_sizes, np.log1p(-hash_cdf)))).astype(
        np.float32
    )


def estimate_jaccard(
    registers: np.ndarray,
    probabilities: np.ndarray,
    other_registers: np.ndarray,
    other_probabilities: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return one sketch's estimated Jaccard similarity to each of the others, and the number of buckets used.

    Registers of unrelated sets collide when their leading-zero counts and mantissas match by chance. The
    expected number of collisions, from :func:`leading_zero_probabilities`, is subtracted from the matches.
    """
    used_buckets = _count_per_row((other_registers | registers) > 0)
    matches = _count_per_row(other_registers == registers) - (BUCKETS - used_buckets)
    expected_collisions = (
        other_probabilities @ probabilities * (BUCKETS / 2**MANTISSA_BITS)
    )
    return (
        np.maximum(matches - expected_collisions, 0) / np.maximum(used_buckets, 1),
        used_buckets,
    )


def _count_per_row(mask: np.ndarray) -> np.ndarray:
    return mask.view(np.uint8).sum(axis=1, dtype=np.int16)
