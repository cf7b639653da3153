"""Identify a document's language with multinomial naive Bayes over hashed character n-grams.

Text is lowercased, and runs of non-letter ASCII characters are collapsed to one space. Training and
prediction use every n-gram, without truncating long texts. Any number of languages is supported,
because their log probabilities are broadcast in blocks of bounded size.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecast_lake.llm.batches import (
    batch_udf,
    each_text,
    limit_arrow_batch_size,
    lengths_to_offsets,
)
from forecast_lake.llm.expressions import text_or_empty
from forecast_lake.operators.rows import unique_column_name
from forecast_lake.workspace import materialize

UNDETERMINED_LANGUAGE = "und"
BUCKET_BITS = 16
# Maximum languages times buckets per block. Bounds a task's count buffer and the rows collected and broadcast.
MAX_BLOCK_CELLS = 2**24

_LONGEST_NGRAM = 4
_CHARS_PER_PIECE = 256 * 1024
_ODD_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")
_SEPARATOR_PATTERN = re.compile(r"[\x00-\x60\x7B-\x7F]+")

# A chunk of lowercased text and the number of leading characters that overlap the previous chunk.
TextChunk = tuple[str, int]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: its ``languages``, their ``log_priors``, and the n-gram ``count`` per ``lang`` and ``bucket``.

    ``seen`` is a mask of the buckets observed in training for any language.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    counts: DataFrame
    seen: np.ndarray
    smoothing: float

    def blocks(self) -> list[slice]:
        """Split the languages into blocks small enough to broadcast."""
        block_size = max(MAX_BLOCK_CELLS // len(self.seen), 1)
        return [
            slice(start, start + block_size)
            for start in range(0, len(self.languages), block_size)
        ]

    def log_likelihoods(self, block: slice) -> np.ndarray:
        """Return the block's log-likelihood matrix, with one row per bucket and one column per language."""
        languages = self.languages[block]
        block_counts = self.counts.filter(F.col("lang").isin(*languages)).toArrow()
        counts = np.full((len(self.seen), len(languages)), self.smoothing)
        counts[
            block_counts["bucket"],
            pc.index_in(block_counts["lang"], pa.array(languages)),
        ] += block_counts["count"]
        counts /= counts.sum(axis=0)
        # Ignore n-grams unseen in training; smoothing would otherwise favor the language with the least text.
        counts[~self.seen] = 1
        return np.log(counts, out=counts).astype(np.float32)


def fit_language_model(
    docs: DataFrame, bucket_bits: int = BUCKET_BITS, smoothing: float = 0.1
) -> LanguageModel:
    """Fit a model on all documents with a non-null ``lang`` and ``text``. Rows are not deduplicated."""
    limit_arrow_batch_size(docs.sparkSession)
    labelled = (
        docs.select("lang", "text")
        .dropna()
        .select("lang", text_or_empty().alias("text"))
    )
    per_task = labelled.mapInArrow(
        partial(_count_ngrams, bits=bucket_bits), "lang string, bucket bigint, n bigint"
    )
    counts = materialize(
        per_task.groupBy("lang", "bucket").agg(F.sum("n").alias("count")),
        "language-counts",
    )

    # An extra bucket after the n-gram buckets holds the document count.
    is_ngram = F.col("bucket") < 1 << bucket_bits
    seen = np.zeros(1 << bucket_bits, bool)
    totals = counts.filter(~is_ngram).toArrow().sort_by("lang")
    seen[
        counts.filter(is_ngram)
        .select("bucket")
        .distinct()
        .toArrow()["bucket"]
        .to_numpy()
    ] = True
    log_priors = np.log(
        totals["count"].to_numpy() / max(totals["count"].to_numpy().sum(), 1)
    )
    return LanguageModel(
        tuple(totals["lang"].to_pylist()),
        log_priors,
        counts.filter(is_ngram),
        seen,
        float(smoothing),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language as ``lang_pred`` and its posterior probability as ``score``. Only ``text`` is read.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    Ties are broken alphabetically. Empty input produces empty output. The documents are materialized once
    for each block of languages after the first.
    """
    preds_col = unique_column_name(docs, "guesses")
    scored = docs.withColumn(
        preds_col,
        F.array().cast("array<struct<cost: double, lang: string, mass: double>>"),
    )
    for block_index, block in enumerate(model.blocks()):
        scored = materialize(scored, "guesses") if block_index else scored
        scored = scored.withColumn(
            preds_col,
            F.array_compact(
                F.array_append(preds_col, _predict_block_language(model, block))
            ),
        )
    best = F.array_min(preds_col)
    mass = F.aggregate(
        preds_col,
        F.lit(0.0),
        lambda acc, x: acc + x["mass"] * F.exp(best["cost"] - x["cost"]),
    )
    language = F.nvl(best["lang"], F.lit(UNDETERMINED_LANGUAGE))
    score = F.when(mass > 0, 1 / mass).otherwise(0.0)
    return scored.withColumns({"lang_pred": language, "score": score}).drop(preds_col)


def _predict_block_language(model: LanguageModel, block: slice) -> Column:
    """Return a block's best ``lang``, its negative log probability (``cost``) and the block's relative ``mass``."""
    broadcast_matrix = model.counts.sparkSession.sparkContext.broadcast(
        model.log_likelihoods(block)
    )
    languages = pa.array(model.languages[block])
    log_priors = model.log_priors[block]

    def predict_language(texts: pa.Array) -> pa.Array:
        has_no_letters = pa.array(
            [not any(map(str.isalpha, text)) for text in each_text(texts)]
        )
        log_joint = _compute_log_likelihoods(texts, broadcast_matrix.value) + log_priors
        best = log_joint.max(axis=1)
        fields = [
            -best,
            languages.take(log_joint.argmax(axis=1)),
            np.exp(log_joint - best[:, None]).sum(axis=1),
        ]
        return pa.StructArray.from_arrays(
            fields, ["cost", "lang", "mass"], mask=has_no_letters
        )

    return batch_udf(predict_language, "cost double, lang string, mass double")(
        text_or_empty()
    )


def _normalize_case(text: str) -> str:
    """Lowercase and normalize final sigma, whose form depends on a next letter that may be in another chunk."""
    return text.lower().replace("ς", "σ")


def _pieces(text: str) -> Iterator[TextChunk]:
    """Pad text with spaces and chunk it to bound memory use. Chunks overlap so that no n-gram is lost."""
    text, overlap = f" {text} ", ""
    if len(text) <= _CHARS_PER_PIECE:
        yield _normalize_case(text), 0
        return
    for start in range(0, len(text), _CHARS_PER_PIECE):
        chunk = _SEPARATOR_PATTERN.sub(
            " ", overlap + _normalize_case(text[start : start + _CHARS_PER_PIECE])
        )
        if len(chunk) > len(overlap):
            yield chunk, len(overlap)
        overlap = chunk[1 - _LONGEST_NGRAM :]


def _batch_text_chunks(
    texts: pa.Array, batch_chars: int
) -> Iterator[tuple[list[int], list[TextChunk]]]:
    """Yield chunks in batches of about ``batch_chars`` characters, with the index of each chunk's source text."""
    text_indices, chunks, buffered_chars = [], [], 0
    for text_index, text in enumerate(each_text(texts)):
        for chunk in _pieces(text):
            if buffered_chars >= batch_chars:
                yield text_indices, chunks
                text_indices, chunks, buffered_chars = [], [], 0
            text_indices.append(text_index)
            chunks.append(chunk)
            buffered_chars += len(chunk[0])
    if chunks:
        yield text_indices, chunks


def _build_ngram_matrices(
    chunks: list[TextChunk], bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the column indices and row offsets of a chunk-by-bucket CSR matrix for each n-gram length."""
    texts, overlaps = zip(*chunks)
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    starts = lengths_to_offsets(list(map(len, texts)))[:-1]
    is_letter = (code_points > 127) | (code_points - np.uint32(ord("a")) < 26)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[starts] = True
    offsets = lengths_to_offsets(np.add.reduceat(keep_mask, starts, dtype=np.int64))
    code_points = np.where(is_letter, code_points, _SPACE)[keep_mask]
    overlap_indices = [
        offsets[chunk] + i
        for chunk in np.flatnonzero(overlaps)
        for i in range(overlaps[chunk])
    ]

    # Left-pad the n-grams at the start of each text with spaces, so they do not depend on the previous text.
    hashes = np.zeros_like(code_points)
    lagged = code_points
    for _ in range(_LONGEST_NGRAM):
        hashes = (hashes ^ (hashes >> np.uint32(15)) ^ lagged) * _ODD_MULTIPLIER
        buckets = hashes >> np.uint32(32 - bits)
        yield (
            np.delete(buckets, overlap_indices) if overlap_indices else buckets
        ), offsets - lengths_to_offsets(overlaps)
        lagged = np.roll(lagged, 1)
        lagged[offsets[:-1]] = _SPACE


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], bits: int
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language and bucket, flushing whenever the buffer reaches the block size."""
    counts = defaultdict(lambda: np.zeros((1 << bits) + 1, np.int64))

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while counts:
            language, row = counts.popitem()
            buckets = np.flatnonzero(row)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(buckets)),
                    "bucket": buckets,
                    "n": row[buckets],
                }
            )

    for batch in batches:
        labels = batch["lang"].dictionary_encode()
        for label_index, language in enumerate(labels.dictionary.to_pylist()):
            texts = batch["text"].filter(labels.indices.to_numpy() == label_index)
            counts[language][-1] += len(texts)
            for _, chunks in _batch_text_chunks(texts, _CHARS_PER_PIECE):
                for buckets, _ in _build_ngram_matrices(chunks, bits):
                    counts[language][:-1] += np.bincount(buckets, minlength=1 << bits)
            if len(counts) << bits >= MAX_BLOCK_CELLS:
                yield from flush_counts()
    yield from flush_counts()


def _compute_log_likelihoods(texts: pa.Array, matrix: np.ndarray) -> np.ndarray:
    """Multiply the texts' sparse n-gram counts by ``matrix``, giving one row per text and one column per language."""
    totals = np.zeros((len(texts), matrix.shape[1]))
    batch_chars = max(_CHARS_PER_PIECE // matrix.shape[1], 1)
    for text_indices, chunks in _batch_text_chunks(texts, batch_chars):
        ngram_matrices = _build_ngram_matrices(chunks, len(matrix).bit_length() - 1)
        sums = (
            np.add.reduceat(matrix.take(buckets, axis=0), offsets[:-1])
            for buckets, offsets in ngram_matrices
        )
        np.add.at(totals, text_indices, sum(sums))
    return totals
