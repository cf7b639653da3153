"""Count tokens with a cache, so that no text is encoded twice by the same tokenizer.

The cache is a table of counts keyed by two digests: one of the tokenizer version, and one of the text after a
normalisation that preserves its token count. A run looks up all digests, encodes each cache miss once,
and appends the new counts in a single commit.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice, pairwise
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from forecast_lake.llm.batches import batch_udf, each_text, batch_texts
from forecast_lake.llm.expressions import text_or_empty
from forecast_lake.operators.joins import MAX_BROADCAST_BYTES, skew_join
from forecast_lake.operators.rows import with_pushdown_barrier, unique_column_name
from forecast_lake.operators.sizes import estimated_bytes
from forecast_lake.sinks.tables import AppendTable
from forecast_lake.workspace import materialize, scratch_tables

CACHE_SCHEMA = (
    StructType()
    .add("tokenizer", StringType())
    .add("digest", BinaryType())
    .add("n_tokens", LongType())
)

_REMEMBERED_BYTES = 128 * 1024 * 1024
_BYTES_PER_ENTRY = 96
_CHARS_PER_STRETCH = 64 * 1024
# Candidate split points (ends of letter runs), how many to try per chunk, and the context to check on each side.
_LETTERS_END_PATTERN = re.compile(r"(?<=[^\W\d_])[\W\d_]")
_CUTS_TRIED, _CONTEXT_CHARS = 100, 256
# Pipeline steps of a tokenizer that discards whitespace and processes each word independently.
_WORDWISE_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_SPLITTERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


@dataclass(frozen=True)
class TokenizerFile:
    """A ``tokenizers`` (.json) or SentencePiece (.model) file. Its content is serialised with the tasks."""

    content: bytes
    is_json: bool
    wordwise: bool

    @classmethod
    def load(cls, path: str) -> TokenizerFile:
        content = Path(path).read_bytes()
        suffix = Path(path).suffix
        if suffix not in (".json", ".model"):
            raise ValueError(f"a tokenizer file ends in .json or .model: {path}")
        return cls(
            content,
            suffix == ".json",
            suffix == ".json" and _supports_wordwise_counting(json.loads(content)),
        )

    def version(self) -> str:
        """Return a digest of the file content and the tokenizer library's version."""
        library = tokenizers if self.is_json else sentencepiece
        return hashlib.sha256(
            f"{library.__name__} {library.__version__}\n".encode() + self.content
        ).hexdigest()

    def normalised(self, text: Column) -> Column:
        """Collapse and trim ASCII whitespace if this tokenizer ignores it; otherwise return the text unchanged."""
        return (
            F.trim(F.regexp_replace(text, r"\s(?:\s+|(?<! ))", " "))
            if self.wordwise
            else text
        )

    def count(self, normalised_text: Column) -> Column:
        """Count tokens without adding special tokens, truncating or padding."""

        def count_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            count_batch = self._counter()
            for texts in batches:
                yield pa.array(
                    chain.from_iterable(
                        map(count_batch, batch_texts(each_text(texts)))
                    ),
                    pa.int64(),
                )

        return batch_udf(count_texts, "bigint")(normalised_text)

    def _counter(self) -> Callable[[list[str]], list[int]]:
        if not self.is_json:
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda texts: list(map(len, processor.encode(texts, num_threads=1)))
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return (
            _WordwiseTokenCounter(tokenizer)
            if self.wordwise
            else partial(_encoded_lengths, tokenizer)
        )


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache_path: str,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Add an ``n_tokens`` column, which is 0 for null or empty texts, and update the cache.

    The cache is created if missing and can be shared by several tokenizers. A failed run adds nothing to it.
    Concurrent runs may append duplicate counts, which is harmless. Empty input yields empty output.

    If the text is not needed in the output, pass the columns to return in ``only``, including ``doc_id``. They are
    then materialized in the first pass, and the counts are joined to them instead of to the corpus.

    If the tokenizer processes words independently, long texts are split at its own boundaries. Otherwise, and
    for an unbroken run of letters, the text is encoded whole, using over 100 bytes of memory per input byte.
    """
    spark = docs.sparkSession
    version = tokenizer.version()
    cache = AppendTable(spark, cache_path, CACHE_SCHEMA)
    content = tokenizer.normalised(text_or_empty())

    def read_cached_counts() -> DataFrame:
        return cache.read().filter(F.col("tokenizer") == version)

    digest_col = unique_column_name(docs, "digest")
    tokens_col = unique_column_name(docs, "tokens")
    hashed_df = docs.withColumn(digest_col, _digest(content))
    if only is not None:
        hashed_df = materialize(hashed_df.select(*only, digest_col), "digested")
    with scratch_tables(spark) as materialize_temp:
        digest_counts = materialize_temp(
            hashed_df.groupBy(F.col(digest_col).alias("digest")).count(), "digests"
        )
        cache_misses = materialize_temp(
            digest_counts.join(read_cached_counts(), "digest", "left_anti").select(
                "digest"
            ),
            "misses",
        )
        if not cache_misses.isEmpty():
            texts = _get_uncached_texts(
                docs.select(content.alias("content")), cache_misses
            )
            new_counts = texts.withColumn("n_tokens", tokenizer.count(F.col("content")))
            cache.append(new_counts.withColumn("tokenizer", F.lit(version)))
        token_counts = materialize(
            digest_counts.join(read_cached_counts(), "digest")
            .drop("tokenizer")
            .distinct(),
            "token-counts",
        )

    token_counts = token_counts.withColumnsRenamed(
        {"digest": digest_col, "n_tokens": tokens_col}
    )
    joined_df = skew_join(
        hashed_df,
        token_counts.drop("count"),
        [digest_col],
        "doc_id",
        "left",
        counts=token_counts,
    )
    return joined_df.withColumn("n_tokens", F.col(tokens_col)).drop(
        digest_col, tokens_col
    )


def _digest(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def _get_uncached_texts(texts: DataFrame, cache_misses: DataFrame) -> DataFrame:
    """Return the ``content`` for each cache miss. Texts are deduplicated map-side and shuffled only once."""
    texts = texts.select(
        with_pushdown_barrier("content", _digest(F.col("content")).alias("digest"))
    )
    if estimated_bytes(cache_misses) <= MAX_BROADCAST_BYTES:
        return texts.join(
            F.broadcast(cache_misses), "digest", "left_semi"
        ).dropDuplicates(["digest"])
    return texts.dropDuplicates(["digest"]).join(cache_misses.hint("merge"), "digest")


def _supports_wordwise_counting(config: dict) -> bool:
    """Return whether a text's token count is guaranteed to equal the sum of its per-word counts."""

    def get_steps(stage: dict | None, key: str) -> list[dict]:
        return stage.get(key, [stage]) if stage else []

    splitter, *remaining_steps = get_steps(
        config["pre_tokenizer"], "pretokenizers"
    ) or [None]
    return (
        all(
            step in _WORDWISE_NORMALISERS
            for step in get_steps(config["normalizer"], "normalizers")
        )
        and splitter in _WORDWISE_SPLITTERS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
    )


def _encoded_lengths(tokenizer: tokenizers.Tokenizer, texts: list[str]) -> list[int]:
    return list(map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False)))


class _WordwiseTokenCounter:
    """Counts tokens in normalised texts by summing cached per-word counts, so a task encodes a frequent word once."""

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        self._tokenizer = tokenizer
        self._known = {}
        self._known_bytes = 0
        self._added = [
            token.content.lower()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]

    def __call__(self, texts: list[str]) -> list[int]:
        short_counts = iter(
            self._count([text for text in texts if len(text) <= _CHARS_PER_STRETCH])
        )
        return [
            (
                next(short_counts)
                if len(text) <= _CHARS_PER_STRETCH
                else self._count_long(text)
            )
            for text in texts
        ]

    def _count(self, texts: list[str]) -> list[int]:
        if self._known_bytes > _REMEMBERED_BYTES:
            self._known, self._known_bytes = {}, 0
        words_per_text = [text.split(" ") for text in texts]
        uncached_words = list(
            set(chain.from_iterable(words_per_text)).difference(self._known)
        )
        self._known.update(
            zip(uncached_words, _encoded_lengths(self._tokenizer, uncached_words))
        )
        self._known_bytes += _BYTES_PER_ENTRY * len(uncached_words) + 4 * sum(
            map(len, uncached_words)
        )
        return [sum(map(self._known.__getitem__, words)) for words in words_per_text]

    def _count_long(self, text: str) -> int:
        split_points = (
            self._cut_after(text, start)
            for start in range(_CHARS_PER_STRETCH, len(text), _CHARS_PER_STRETCH)
        )
        return sum(
            self._count([text[start:end]])[0]
            for start, end in pairwise([0, *filter(None, split_points), len(text)])
        )

    def _cut_after(self, text: str, start: int) -> int | None:
        """Find a split point: the chunk's first space, falling back to a pre-tokenizer boundary, or None."""
        if (space_index := text.find(" ", start, start + _CHARS_PER_STRETCH)) >= 0:
            return space_index
        candidates = islice(
            _LETTERS_END_PATTERN.finditer(text, start, start + _CHARS_PER_STRETCH),
            _CUTS_TRIED,
        )
        return next(
            (
                match.start()
                for match in candidates
                if self._is_boundary(text, match.start())
            ),
            None,
        )

    def _is_boundary(self, text: str, offset: int) -> bool:
        left = text[max(offset - _CONTEXT_CHARS, 0) : offset]
        right = text[offset : offset + _CONTEXT_CHARS]
        has_added_token = any(token in (left + right).lower() for token in self._added)
        return not has_added_token and self._pieces(left) + self._pieces(
            right
        ) == self._pieces(left + right)

    def _pieces(self, text: str) -> list[str]:
        normalised_text = (
            self._tokenizer.normalizer.normalize_str(text)
            if self._tokenizer.normalizer
            else text
        )
        return [
            piece
            for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(
                normalised_text
            )
        ]
