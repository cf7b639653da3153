"""Compute a text's set of word shingles, each encoded as a 57-bit hash packed with its length.

Words are split on ASCII whitespace and compared with ``A`` to ``Z`` lowercased. A text with fewer
words than the shingle size yields one shingle, and a text without words yields none.

Two different shingles of equal length collide with probability 2 ** -57. For longer texts, that changes an overlap
by at most one. Among a billion distinct single-shingle texts, however, up to about three pairs will be
false duplicates; :mod:`forecast_lake.llm.minhash_dedup` verifies its matches against the actual words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from xxhash import xxh3_128_digest

from forecast_lake.llm.batches import (
    batch_udf,
    each_text,
    hash_ngrams,
    hash_words,
    batch_texts,
    to_list_array,
    lengths_to_offsets,
)

# A shingle's high bits decrease with its byte length, so long shingles, which tend to be rare, sort first.
_LENGTH_BITS = 6
_LONGEST = 2**_LENGTH_BITS - 1


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield a sorted array of distinct shingles for each text."""
    for batch in batch_texts(each_text(texts)):
        tokens, counts = [], []
        for text in batch:
            text_tokens = text.encode().lower().split()
            if text_tokens:
                text_tokens += [b""] * (shingle_size - len(text_tokens))
            tokens += text_tokens
            counts.append(len(text_tokens))
        byte_offsets = lengths_to_offsets(
            np.fromiter(map(len, tokens), np.int64, len(tokens))
        )
        lengths = np.minimum(
            (byte_offsets[shingle_size:] - byte_offsets[:-shingle_size])
            * 4
            // shingle_size,
            _LONGEST,
        )
        hashes = hash_ngrams(hash_words(tokens), shingle_size) >> np.uint64(
            _LENGTH_BITS + 1
        )
        shingles = (_LONGEST - lengths) << (63 - _LENGTH_BITS) | hashes.view(np.int64)
        for start, count in zip(lengths_to_offsets(counts).tolist(), counts):
            ordered = np.sort(
                shingles[start : start + max(count - shingle_size + 1, 0)]
            )
            yield np.concatenate(
                [ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]]
            )


def shingle_set(text: Column, shingle_size: int) -> Column:
    """Return an array column of the text's distinct shingles."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        return to_list_array(list(shingle_sets(texts, shingle_size)), np.int64)

    return batch_udf(compute_shingles, "array<bigint>")(text)


def summarize_shingle_set(
    text: Column, shingle_size: int, prefix_percent: int
) -> Column:
    """Return a struct of the shingle set's ``size``, 128-bit ``digest`` and prefix (``head``).

    The prefix is the first ``prefix_percent`` percent of the sorted set, rounded down, plus one shingle.
    """

    def summarize_batch(texts: pa.Array) -> pa.Array:
        sizes, digests, prefixes = [], [], []
        for shingles in shingle_sets(texts, shingle_size):
            sizes.append(len(shingles))
            digests.append(xxh3_128_digest(shingles))
            prefixes.append(
                shingles[: len(shingles) * prefix_percent // 100 + 1].copy()
            )
        fields = [
            pa.array(sizes, pa.int64()),
            pa.array(digests, pa.binary()),
            to_list_array(prefixes, np.int64),
        ]
        return pa.StructArray.from_arrays(fields, ["size", "digest", "head"])

    return batch_udf(summarize_batch, "size bigint, digest binary, head array<bigint>")(
        text
    )
