"""Byte-level BPE encoding and decoding.

The encoder backtracks instead of applying merges. A token sequence is a valid BPE encoding if and only if
every adjacent pair is the encoding of its own bytes (van Antwerpen and Neubeck, 2024). The encoder takes the
longest match from an Aho-Corasick automaton and looks up whether it is compatible with the previous token.
If not, it tries a shorter token or backtracks. Dead-end positions are never revisited, so encoding time
is linear in the length of the text.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import Column
from pyspark.sql import functions as F

from forecast_lake.llm.batches import BoundedCache, batch_udf, each_text, to_list_array
from forecast_lake.llm.expressions import text_or_empty

# Byte-level pre-tokenization regex, with placeholders for the letter, number and whitespace classes.
_PRETOKEN_PATTERN = (
    " ?[{L}]+|'(?:s|t|re|ve|m|ll|d)| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_BMP_SIZE = 0x10000
# A space after a non-whitespace character always starts a new pre-token.
_SAFE_SPLIT_PATTERN = regex.compile(r"(?<=\S) ")
_CHARS_PER_STRETCH = 64 * 1024
_NUM_BYTE_TOKENS = 256
_REMEMBERED_BYTES = 56 * 1024 * 1024
_BYTES_PER_ENTRY = 128
_REMEMBERED_PAIRS = 500_000


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens indexed by rank: 256 byte tokens, then one per merge. ``spellings`` stores their bytes as Latin-1."""

    spellings: list[str]
    ids: list[int]
    parts: list[tuple[int, int] | None]
    merged: dict[tuple[int, int], int]
    special_ids: dict[str, int]
    bytes_by_id: pa.LargeBinaryArray
    basic_pattern: str
    full_pattern: str

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a ``tokenizers`` JSON file. Raise ``ValueError`` unless it defines a plain byte-level BPE."""
        config = json.loads(Path(path).read_text("utf-8"))
        _validate_byte_level_bpe(config)
        byte_decoder = _build_byte_decoder()
        ids = {
            token.translate(byte_decoder): token_id
            for token, token_id in config["model"]["vocab"].items()
        }
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        by_id = {
            token_id: token_str.encode("latin-1") for token_str, token_id in ids.items()
        }
        by_id |= {
            token_id: content.encode() for content, token_id in special_ids.items()
        }
        bytes_by_id = pa.array(
            [by_id.get(token_id, b"") for token_id in range(max(by_id) + 2)],
            pa.large_binary(),
        )

        ranks = {chr(byte): byte for byte in range(_NUM_BYTE_TOKENS)}
        byte_ids = [ids[token_str] for token_str in ranks]
        patterns = _build_pretoken_pattern(_BMP_SIZE), _build_pretoken_pattern(
            sys.maxunicode + 1
        )
        vocabulary = cls(
            list(ranks),
            byte_ids,
            [None] * _NUM_BYTE_TOKENS,
            {},
            special_ids,
            bytes_by_id,
            *patterns,
        )
        for merge in config["model"]["merges"]:
            left, right = (
                part.translate(byte_decoder)
                for part in (merge.split(" ") if isinstance(merge, str) else merge)
            )
            if left not in ranks or right not in ranks or left + right in ranks:
                raise ValueError(
                    f"the merge {merge!r} does not make a new token of two earlier ones"
                )
            pair = ranks[left], ranks[right]
            if not vocabulary.compatible(pair):
                raise ValueError(
                    f"earlier merges never leave the two tokens of {merge!r} side by side"
                )
            ranks[left + right] = vocabulary.merged[pair] = len(ranks)
            vocabulary.spellings.append(left + right)
            vocabulary.ids.append(ids[left + right])
            vocabulary.parts.append(pair)
        return vocabulary

    def compatible(self, pair: tuple[int, int]) -> bool:
        """Return whether BPE encodes the concatenated bytes of two tokens as that same pair.

        Undo their merges in reverse order, checking at each step that no merge across the token
        boundary would have been applied first. Ties go to the leftmost merge.
        """
        left, right = pair
        rank_limit = sys.maxsize
        while self.merged.get((left, right), rank_limit) >= rank_limit:
            if left < _NUM_BYTE_TOKENS and right < _NUM_BYTE_TOKENS:
                return True
            if left > right:
                rank_limit, left = left, self.parts[left][1]
            else:
                rank_limit = right + 1
                right = self.parts[right][0]
        return False


class BacktrackingEncoder:
    """A per-task BPE encoder with bounded caches for encoded pre-tokens and pair compatibility."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._lengths = list(map(len, vocabulary.spellings))
        # Pair compatibility cache, indexed by left token and populated lazily.
        self._followers: list[dict[int, bool]] = [{} for _ in vocabulary.ids]
        self._pairs_learned = 0
        self._encoded = BoundedCache(
            self._encode_piece, _REMEMBERED_BYTES, _estimate_entry_bytes
        )
        # The automaton reports matches by end position, so match on reversed bytes to get start positions.
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for rank, token_str in enumerate(vocabulary.spellings):
            self._automaton.add_word(token_str[::-1], rank)
        self._automaton.make_automaton()
        self._shorter = BoundedCache(self._longest_proper_prefix, len(self._lengths))

        special_pattern = "|".join(
            map(regex.escape, sorted(vocabulary.special_ids, key=len, reverse=True))
        )
        self._specials = regex.compile(f"({special_pattern or '(?!)'})")
        self._basic_pieces = re.compile(vocabulary.basic_pattern)
        self._all_pieces = re.compile(vocabulary.full_pattern)

    def encode(self, text: str) -> np.ndarray:
        """Encode a text as token ids. Special token strings in the text map to their special token ids."""
        ids = array("i")
        for i, segment in enumerate(self._specials.split(text)):
            if i % 2:
                ids.append(self._vocabulary.special_ids[segment])
            else:
                for pretokens in chain.from_iterable(
                    map(self._cut, _iter_text_chunks(segment))
                ):
                    ids.frombytes(b"".join(map(self._encoded.__getitem__, pretokens)))
        return np.frombuffer(ids, np.int32)

    def _cut(self, text: str) -> Iterable[Sequence[str]]:
        """Pre-tokenize a chunk. Oversized chunks, which had no space to split on, are returned in batches."""
        # Basic Multilingual Plane (BMP) characters use a bitmap lookup, but higher ranges are scanned linearly.
        is_bmp = len(text.encode("utf-16-le")) == 2 * len(text)
        pattern = self._basic_pieces if is_bmp else self._all_pieces
        if len(text) <= 2 * _CHARS_PER_STRETCH:
            return [pattern.findall(text)]
        return batched(map(re.Match.group, pattern.finditer(text)), _CHARS_PER_STRETCH)

    def _encode_piece(self, piece: str) -> bytes:
        reversed_piece = piece.encode()[::-1].decode("latin-1")
        # Positions count down from the first byte. The longest match at each position is reported first.
        longest_matches, position = array("i"), -1
        for end, token in self._automaton.iter(reversed_piece):
            if end != position:
                longest_matches.append(token)
                position = end
        lengths = self._lengths
        pair_cache = self._followers
        prefix_cache = self._shorter
        tokens = array("i")
        dead_ends = bytearray(len(reversed_piece) + 1)
        token = longest_matches[position]
        while True:
            is_compatible = pair_cache[tokens[-1]].get(token) if tokens else True
            if is_compatible is None:
                is_compatible = self._learn_pair(tokens[-1], token)
            if is_compatible and not dead_ends[end := position - lengths[token]]:
                tokens.append(token)
                if end < 0:
                    return array(
                        "i", map(self._vocabulary.ids.__getitem__, tokens)
                    ).tobytes()
                position, token = end, longest_matches[end]
            elif token >= _NUM_BYTE_TOKENS:
                token = prefix_cache[token]
            else:
                dead_ends[position] = True
                token = tokens.pop()
                position += lengths[token]

    def _learn_pair(self, left: int, right: int) -> bool:
        self._pairs_learned += 1
        if self._pairs_learned % _REMEMBERED_PAIRS == 0:
            for row in self._followers:
                row.clear()
        is_compatible = self._followers[left][right] = self._vocabulary.compatible(
            (left, right)
        )
        return is_compatible

    def _longest_proper_prefix(self, token: int) -> int:
        reversed_token = self._vocabulary.spellings[token][::-1]
        prefixes = (reversed_token[start:] for start in range(1, len(reversed_token)))
        return self._automaton.get(next(filter(self._automaton.exists, prefixes)))


def bpe_encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode a text column as token ids without adding special tokens. Null or empty text gives an empty array.

    Texts can be any length, with or without spaces. Encoding uses a few bytes of memory per input byte.
    """

    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = BacktrackingEncoder(vocabulary)
        for texts in batches:
            yield to_list_array(list(map(encoder.encode, each_text(texts))), np.int32)

    return batch_udf(encode_texts, "array<int>")(text_or_empty(text))


def bpe_decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, including special tokens. A null array decodes to an empty string.

    Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    # Token bytes are stored in one buffer with offsets indexed by id. The last entry is an empty sentinel.
    bytes_by_id = vocabulary.bytes_by_id
    sentinel_id = len(bytes_by_id) - 1

    def decode_ids(rows: pa.Array) -> pa.Array:
        texts = []
        for row in rows:
            clamped_ids = np.minimum(
                row.values.fill_null(-1).to_numpy().view(np.uint32), sentinel_id
            )
            texts.append(
                bytes_by_id.take(clamped_ids)
                .buffers()[2]
                .to_pybytes()
                .decode(errors="replace")
                .encode()
            )
        return pa.array(texts, pa.string())

    return batch_udf(decode_ids, "string")(
        F.coalesce(ids, F.array()).cast("array<int>")
    )


def _estimate_entry_bytes(piece: str, ids: bytes) -> int:
    return _BYTES_PER_ENTRY + 4 * len(piece) + len(ids)


def _iter_text_chunks(text: str) -> Iterator[str]:
    """Split a long text into chunks at pre-token boundaries, to avoid holding all its pre-tokens in memory."""
    start = 0
    while boundary := _SAFE_SPLIT_PATTERN.search(text, start + _CHARS_PER_STRETCH):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "byte_fallback",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "only byte-level BPE without a normaliser, prefix space or word marks is supported"
        )


def _build_byte_decoder() -> dict[int, int]:
    """Map the placeholders (U+0100 and up) that vocabulary files use for space and non-printable bytes back to bytes."""
    escaped_bytes = (
        byte
        for byte in range(_NUM_BYTE_TOKENS)
        if not chr(byte).isprintable() or chr(byte) == " "
    )
    return {_NUM_BYTE_TOKENS + i: byte for i, byte in enumerate(escaped_bytes)}


def _build_pretoken_pattern(num_code_points: int) -> str:
    """Build the pre-tokenization regex with explicit character ranges for code points below ``num_code_points``."""
    characters = (
        np.arange(num_code_points, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    known_chars = characters.translate(
        dict.fromkeys(map(ord, _find_unknown_characters(characters)), "#")
    )

    def build_ranges(char_class: str) -> str:
        return "".join(
            f"{re.escape(run[0])}-{re.escape(run[-1])}"
            for run in regex.findall(f"{char_class}+", known_chars)
        )

    return _PRETOKEN_PATTERN.format(
        L=build_ranges(r"\p{L}"), N=build_ranges(r"\p{N}"), S=build_ranges(r"\s")
    )


def _find_unknown_characters(characters: str) -> str:
    """Return letters and numbers too new for the Unicode tables in ``tokenizers``, which treats them as punctuation."""
    unassigned = "".join(
        c
        for c in "".join(regex.findall(r"[\p{L}\p{N}]+", characters))
        if unicodedata.category(c) == "Cn"
    )
    unmatched = tokenizers.pre_tokenizers.Split(
        tokenizers.Regex(r"[\p{L}\p{N}]+"), "removed"
    ).pre_tokenize_str(unassigned)
    return "".join(segment for segment, _ in unmatched)
