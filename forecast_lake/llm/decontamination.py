"""Detect and remove benchmark contamination in training documents using n-gram overlap.

Words are sequences of ASCII letters, digits and non-ASCII characters, compared with ASCII letters
lowercased. Each benchmark item yields sliding windows of ``window_size`` words, or a single window if it is
shorter. A document word is a hit if it falls within any occurrence of a window. Null or empty text has no
words: such an item matches nothing, and such a document is clean. Items with a null id still produce hits
but are omitted from ``item_ids``.

Benchmark windows are broadcast and joined on their hash, so only the hits are shuffled, not the corpus.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecast_lake.llm.documents import doc_key, filter_by_findings, join_findings
from forecast_lake.llm.expressions import index_range, let, lower_ascii, text_or_empty
from forecast_lake.operators.rows import repeat_rows
from forecast_lake.workspace import Materializer, materialize, scratch_tables

WINDOW_WORDS = 10
MAX_BLOCK_BYTES = 64 * 1024 * 1024

# Non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_WINDOWS_PER_CHUNK = 128
# Overhead per broadcast row, excluding the window text.
_BYTES_PER_WINDOW = 96


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Return the ``key``, sorted ``hit_words`` positions and matching ``item_ids`` of each contaminated document.

    ``benchmark`` must have ``item_id`` and ``text`` columns. If its windows exceed ``max_block_bytes``, they
    are broadcast sequentially in blocks of that size, and the documents are scanned once per block.
    """
    with scratch_tables(docs.sparkSession) as materialize_temp:
        hits = _scan(
            docs,
            benchmark,
            window_size,
            max_block_bytes,
            materialize_temp,
            with_clean=False,
        )
        return materialize(
            hits.select("key", "hit_words", "item_ids").filter(F.size("hit_words") > 0),
            "overlaps",
        )


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and the :func:`mark_contamination` columns per row, without a second pass over the texts.

    Words are counted in the same scan that finds the hits. Texts are never truncated, duplicate rows are
    preserved, other columns are ignored, and empty input produces empty output.
    """
    with scratch_tables(docs.sparkSession) as materialize_temp:
        metrics = materialize(
            _scan(
                docs,
                benchmark,
                window_size,
                max_block_bytes,
                materialize_temp,
                with_clean=True,
            ),
            "measures",
        )
    return repeat_rows(metrics, "copies").selectExpr(
        "key.doc_id",
        "bigint(n_words) AS n_words",
        "hit_words",
        "item_ids",
        "size(hit_words) > 0 AS contaminated",
    )


def mark_contamination(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Add ``n_words``, the ``hit_words`` and ``item_ids`` from :func:`find_overlaps`, and a ``contaminated`` flag."""

    def build_columns(overlap: Column) -> dict[str, Column]:
        return {
            "n_words": F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast(
                "bigint"
            ),
            "hit_words": F.coalesce(overlap["hit_words"], F.array()),
            "item_ids": F.coalesce(overlap["item_ids"], F.array()),
            "contaminated": overlap.isNotNull(),
        }

    return join_findings(docs, overlaps, build_columns)


def drop_contaminated(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Drop the documents flagged by :func:`find_overlaps`."""
    return filter_by_findings(docs, overlaps, lambda overlap: overlap.isNull())


def remove_contaminated_spans(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Remove each hit word and its trailing separators from ``text``. Clean documents are unchanged."""

    def build_columns(overlap: Column) -> dict[str, Column]:
        def remove_hits(tokens: Column) -> Column:
            clean_indices = F.array_except(
                index_range(F.size(tokens)), overlap["hit_words"]
            )
            return F.array_join(F.transform(clean_indices, lambda i: tokens[i]), "")

        prefix = F.regexp_extract(text_or_empty(), rf"\A[{_SEPARATORS}]*", 0)
        tokens = F.regexp_extract_all(
            text_or_empty(), F.lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0
        )
        return {
            "text": F.when(overlap.isNull(), F.col("text")).otherwise(
                F.concat(prefix, let(tokens, remove_hits))
            )
        }

    return join_findings(docs, overlaps, build_columns)


def _scan(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int,
    max_block_bytes: int,
    materialize_temp: Materializer,
    with_clean: bool,
) -> DataFrame:
    """Aggregate hits by ``key``. If ``with_clean`` is set, include all documents and populate ``n_words`` and ``copies``."""
    if window_size < 1:
        raise ValueError("a window has at least one word")
    benchmark_windows = materialize_temp(
        _build_benchmark_windows(benchmark, window_size), "windows"
    )
    row_bytes = F.octet_length("phrase") + _BYTES_PER_WINDOW + 16 * F.size("item_ids")
    total_bytes, lengths = benchmark_windows.agg(
        F.sum(row_bytes), F.collect_set("length")
    ).first()
    num_blocks = math.ceil((total_bytes or 1) / max_block_bytes)
    doc_windows = _build_document_windows(docs, sorted(lengths) or [window_size])
    hits = [
        _match_windows(
            doc_windows,
            benchmark_windows.filter(F.pmod("hash", F.lit(num_blocks)) == block),
            with_clean and block == 0,
        )
        for block in range(num_blocks)
    ]
    if num_blocks > 1:
        hits = [materialize_temp(block_hits, "hits") for block_hits in hits]

    def union_arrays(col_name: str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(col_name)))).alias(
            col_name
        )

    count_aggs = F.max("n_words").alias("n_words"), F.count("n_words").alias("copies")
    return (
        reduce(DataFrame.union, hits)
        .groupBy("key")
        .agg(union_arrays("hit_words"), union_arrays("item_ids"), *count_aggs)
    )


def _words() -> Column:
    return F.regexp_extract_all(
        lower_ascii(text_or_empty()), F.lit(_WORD_PATTERN), 0
    ).alias("words")


def _window_words() -> Column:
    return F.slice("words", F.col("start") + 1, "length")


def _explode_windows(tokenized: DataFrame) -> DataFrame:
    """Explode to one row per window, at index ``start`` in a ``words`` chunk that begins at ``offset`` in the text.

    With codegen, Spark passes ``words`` along without copying it. Without codegen, it only copies one chunk.
    A chunk shorter than the window produces a single row with a null ``start``.
    """
    chunk_offsets = F.explode(
        F.sequence(F.lit(0), F.size("words"), F.lit(_WINDOWS_PER_CHUNK))
    )
    chunk_words = F.slice(
        "words", F.col("offset") + 1, F.col("length") + _WINDOWS_PER_CHUNK - 1
    )
    chunks = tokenized.withColumn("offset", chunk_offsets).withColumn(
        "words", chunk_words
    )
    return chunks.withColumn(
        "start", F.explode_outer(index_range(F.size("words") - F.col("length") + 1))
    )


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    items = benchmark.select("item_id", _words()).withColumn(
        "length", F.least(F.size("words"), F.lit(window_size))
    )
    window_hash = F.xxhash64(_window_words()).alias("hash")
    phrase = F.array_join(_window_words(), " ").alias("phrase")
    windows = _explode_windows(items.filter("length > 0")).dropna(subset="start")
    return windows.groupBy(window_hash, phrase, "length").agg(
        F.collect_set("item_id").alias("item_ids")
    )


def _build_document_windows(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """Build document windows for each of ``lengths``. ``n_words`` is set only on the first row of each document."""
    tokenized = docs.select(doc_key().alias("key"), _words()).withColumn(
        "n_words", F.size("words")
    )
    is_first = F.expr(
        f"offset = 0 AND coalesce(start, 0) = 0 AND length = {lengths[0]}"
    )
    windows = _explode_windows(
        tokenized.withColumn("length", F.explode(F.lit(lengths)))
    )
    return windows.withColumn("n_words", F.when(is_first, F.col("n_words")))


def _match_windows(
    doc_windows: DataFrame, benchmark_windows: DataFrame, with_clean: bool
) -> DataFrame:
    join_condition = F.xxhash64(_window_words()) == F.col("hash")
    joined = doc_windows.join(
        F.broadcast(benchmark_windows.drop("length")),
        join_condition,
        "left" if with_clean else "inner",
    )
    joined = (
        joined.dropna("all", subset=["hash", "n_words"])
        if with_clean
        else joined.withColumn("n_words", F.lit(None))
    )
    # Compare the words in the projection: a filter would be pushed into the join key and evaluated for every window.
    is_exact_match = F.array_join(_window_words(), " ") == F.col("phrase")
    return joined.select(
        "key",
        F.when(
            is_exact_match,
            F.expr("sequence(offset + start, offset + start + length - 1)"),
        ).alias("hit_words"),
        F.when(is_exact_match, F.col("item_ids")).alias("item_ids"),
        F.col("n_words").cast("int"),
    )
