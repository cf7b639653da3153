"""Utilities for processing Arrow batches of text with bounded memory."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1024 * 1024
_CHARS_AT_ONCE = 256 * 1024
_ROWS_PER_BATCH = 4096
_WHITE_SPACE = re.compile(rb"\s")
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class BoundedCache(dict):
    """A cache that computes missing values and clears itself once the total entry weight reaches ``capacity``."""

    def __init__(
        self,
        compute_fn: Callable,
        capacity: int,
        weight_fn: Callable[..., int] = lambda key, value: 1,
    ):
        self._compute = compute_fn
        self._capacity = capacity
        self._weigh = weight_fn
        self._weight = 0

    def __missing__(self, key):
        if self._weight >= self._capacity:
            self.clear()
            self._weight = 0
        value = self[key] = self._compute(key)
        self._weight += self._weigh(key, value)
        return value


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 1 MiB, unless the session already sets a limit.

    By default, a batch of documents is tens of megabytes. Several copies of the batch and its result
    are held in off-heap memory that neither the JVM nor Python releases.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def batch_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF for large values; see :func:`limit_arrow_batch_size`."""
    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(func, return_type)


def each_text(texts: pa.Array) -> Iterator[str]:
    """Iterate over texts lazily, so that only one is held as a Python string at a time."""
    return (text.as_py() for text in texts)


def batch_texts(
    texts: Iterable[str], target_chars: int = _CHARS_AT_ONCE
) -> Iterator[list[str]]:
    """Group consecutive texts into batches, yielding each batch once it reaches ``target_chars`` characters."""
    batch, num_chars = [], 0
    for text in texts:
        batch.append(text)
        num_chars += len(text) + 1
        if num_chars >= target_chars:
            yield batch
            batch, num_chars = [], 0
    if batch:
        yield batch


def iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """Split a text on ASCII whitespace and yield the words in non-empty chunks of bounded size."""
    start = 0
    while start < len(text):
        separator = _WHITE_SPACE.search(text, start + _CHARS_AT_ONCE)
        end = separator.end() if separator else len(text)
        if words := text[start:end].split():
            yield words
        start = end


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split or combine record batches into batches of roughly ``size`` bytes."""
    buffer = []
    for batch in filter(len, batches):
        rows_per_slice = max(len(batch) * size // batch.nbytes, 1)
        for start in range(0, len(batch), rows_per_slice):
            buffer.append(batch.slice(start, rows_per_slice))
            if sum(part.nbytes for part in buffer) >= size:
                yield pa.concat_batches(buffer)
                buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def iter_key_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group of consecutive rows with the same integer ``key``, across batch boundaries."""
    buffer = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        boundaries = [
            0,
            *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(),
            len(keys),
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            if buffer and (start or buffer[0][key][0].as_py() != keys[0]):
                yield pa.concat_batches(buffer) if len(buffer) > 1 else buffer[0]
                buffer = []
            buffer.append(batch.slice(start, end - start))
    if buffer:
        yield pa.concat_batches(buffer)


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert tuples of Python values to record batches of at most ``_ROWS_PER_BATCH`` rows."""
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(rows: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow list array with one list per NumPy array."""
    values = np.concatenate([np.empty(0, dtype), *rows])
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets([len(row) for row in rows]), pa.int32()), values
    )


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word, deterministic across processes."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``n`` consecutive hashes."""
    num_ngrams = max(len(hashes) - n + 1, 0)
    ngram_hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(n):
        ngram_hashes ^= hashes[offset : offset + num_ngrams]
        ngram_hashes *= _ODD_MULTIPLIER
        ngram_hashes ^= ngram_hashes >> np.uint64(32)
    return ngram_hashes
