"""Extract language-independent text features from word shapes, character classes and repetition.

A word's shape has ``A`` for each run of uppercase letters, ``u`` for letters of unspaced scripts, ``a`` for
other letters, ``0`` for digits and ``'`` for non-ASCII punctuation; any other non-ASCII symbol is
``*``. For example, ``"Über-3,"`` becomes ``"Aa-0,"``.

A character's class is its shape, except that lowercase Latin letters are ``v`` (vowel) or ``c``, prose punctuation
is ``.`` and all other symbols are ``*``.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from forecast_lake.llm.batches import (
    each_text,
    hash_ngrams,
    hash_words,
    lengths_to_offsets,
)

# Maps Unicode categories, or their first letters, to shape symbols.
_SHAPE_OF_CATEGORY = {
    "Lu": "A",
    "L": "a",
    "M": "a",
    "N": "0",
    "P": "'",
    "Z": "'",
    "Cf": "'",
}
# Scripts written without spaces between words.
_UNSPACED_SCRIPTS = (
    "Han",
    "Hiragana",
    "Katakana",
    "Thai",
    "Lao",
    "Khmer",
    "Myanmar",
    "Tibetan",
)
_UNSPACED_SCRIPT_PATTERN = regex.compile(
    "|".join(rf"\p{{Script_Extensions={script}}}" for script in _UNSPACED_SCRIPTS)
)
_VOWELS = "aeiouyæøœıəɛɔ"
_PROSE_MARKS = ".,;:!?'\"()-"
_CHARACTER_CLASSES = " vcAau0.*"
TRIGRAMS = list(map("".join, product(_CHARACTER_CLASSES, repeat=3)))

_PHRASE_WORDS = 3
_CHARS_PER_STRETCH = 256 * 1024
_LAST_WHITESPACE_PATTERN = re.compile(r".*\s", re.ASCII | re.DOTALL)

# Matching and total counts per chunk.
Tally = tuple[np.ndarray, np.ndarray]


class CharacterClassifier:
    """Lazily computes and caches the shape and class of each character."""

    def __init__(self):
        self._shapes, self._classes = np.zeros((2, sys.maxunicode + 1), np.uint8)
        self._trigrams_like = {}

    def look_up(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shapes = self._shapes.take(code_points)
        if not shapes.all():
            for code_point in np.unique(code_points[shapes == 0]):
                self._shapes[code_point] = ord(get_character_shape(chr(code_point)))
                self._classes[code_point] = _CHARACTER_CLASSES.index(
                    class_of(chr(code_point))
                )
            shapes = self._shapes.take(code_points)
        return shapes, self._classes.take(code_points)

    def trigrams_like(self, pattern: str) -> np.ndarray:
        """Return the indices of the character-class trigrams that end in a match of ``pattern``."""
        if pattern not in self._trigrams_like:
            self._trigrams_like[pattern] = np.flatnonzero(
                [bool(re.search(f"(?:{pattern})$", t)) for t in TRIGRAMS]
            )
        return self._trigrams_like[pattern]


class TextProfile:
    """Word and character statistics for a batch of text chunks. Words are split on ASCII whitespace.

    ``before`` holds the two characters that precede each chunk.
    """

    def __init__(
        self, chunks: list[str], before: list[str], classifier: CharacterClassifier
    ):
        self._alphabet = classifier
        self._encoded = [chunk.encode() for chunk in chunks]
        words = [chunk.split() for chunk in self._encoded]
        self._stretch_of = np.repeat(np.arange(len(chunks)), list(map(len, words)))
        # Salt the hashes with the chunk index so that words never match across chunks.
        hashes = np.concatenate(list(map(hash_words, words))) + self._stretch_of.view(
            np.uint64
        )
        self.echoes, self.ends_known_phrase = np.zeros((2, len(hashes)), bool)
        self.echoes[1:] = hashes[1:] == hashes[:-1]
        self.ends_known_phrase[_PHRASE_WORDS - 1 :] = pd.Index(
            hash_ngrams(hashes, _PHRASE_WORDS)
        ).duplicated()

        code_points = np.frombuffer(
            "".join(map(str.__add__, before, chunks)).encode("utf-32-le"), np.uint32
        )
        shapes, classes = classifier.look_up(code_points)
        offsets = lengths_to_offsets([len(chunk) + 2 for chunk in chunks])
        chunk_spans = list(map(slice, offsets[:-1], offsets[1:] - 2))
        trigrams = (
            classes[:-2] * np.int16(len(_CHARACTER_CLASSES)) + classes[1:-1]
        ) * len(_CHARACTER_CLASSES) + classes[2:]
        self._trigrams = np.stack(
            [
                np.bincount(trigrams[span], minlength=len(TRIGRAMS))
                for span in chunk_spans
            ]
        )
        is_repeated = (
            (code_points[2:] == code_points[1:-1])
            & (code_points[2:] == code_points[:-2])
            & (classes[2:] > 0)
        )
        self._stuck = np.array(
            [np.count_nonzero(is_repeated[span]) for span in chunk_spans]
        )

        shapes[offsets[:-1]] = shapes[offsets[:-1] + 1] = ord(" ")
        encoded_shapes = _encode_word_shapes(shapes)
        self._shapes = encoded_shapes.dictionary.to_pylist()
        self._shape_of = encoded_shapes.indices.to_numpy()
        self._is_word = ~self.shaped("u")
        self._words = np.bincount(
            self._stretch_of[self._is_word], minlength=len(chunks)
        )

    def shaped(self, pattern: str) -> np.ndarray:
        """Return a boolean mask of the words whose shape contains a match of ``pattern``."""
        return np.array(
            [re.search(pattern, shape) is not None for shape in self._shapes], bool
        ).take(self._shape_of)

    def of_words(self, mask: np.ndarray) -> Tally:
        """Count selected and total words per chunk, excluding tokens in scripts written without spaces."""
        return (
            np.bincount(
                self._stretch_of[mask & self._is_word], minlength=len(self._words)
            ),
            self._words,
        )

    def of_characters(self, class_pattern: str, among: str = "[^ ]") -> Tally:
        """Count the characters per chunk that match each pattern, by their class and up to two preceding classes."""
        return tuple(
            self._trigrams[:, self._alphabet.trigrams_like(pattern)].sum(axis=1)
            for pattern in (class_pattern, among)
        )

    def stuck_characters(self) -> Tally:
        """Count non-whitespace characters that repeat the previous two, and total characters, per chunk."""
        return self._stuck, self._trigrams.sum(axis=1)

    def redundant_bytes(self) -> Tally:
        """Count bytes saved by compression, and total bytes, per chunk."""
        codec = pa.Codec("zstd", 1)
        sizes = np.array(list(map(len, self._encoded)))
        return sizes - [len(codec.compress(chunk)) for chunk in self._encoded], sizes

    def hashed_counts(self, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return hashed features as a sparse chunk-by-bucket matrix in COO format: rows, columns and counts.

        Each word adds its shape, its shape bigram with the previous word, and any repetition to even buckets.
        Each character adds the class trigram that ends at it to an odd bucket.
        """
        shape_hashes = hash_words([shape.encode() for shape in self._shapes]).take(
            self._shape_of
        )
        previous_hashes = np.where(
            np.diff(self._stretch_of, prepend=-1) == 0,
            np.roll(shape_hashes, 1),
            np.uint64(0),
        )
        repeated_word_hash, repeated_phrase_hash = hash_words(
            [b"echo", b"known phrase"]
        )

        def encode_cells(chunk_ids: np.ndarray, features: np.ndarray) -> np.ndarray:
            return (
                chunk_ids << bits
                | (features >> np.uint64(65 - bits)).astype(np.int64) << 1
            )

        word_cells = (
            encode_cells(self._stretch_of, shape_hashes),
            encode_cells(
                self._stretch_of, previous_hashes * np.uint64(31) + ~shape_hashes
            ),
            encode_cells(self._stretch_of[self.echoes], repeated_word_hash),
            encode_cells(
                self._stretch_of[self.ends_known_phrase], repeated_phrase_hash
            ),
        )
        cells, counts = np.unique(np.concatenate(word_cells), return_counts=True)
        rows, trigrams = np.nonzero(self._trigrams)
        cells = np.concatenate(
            [cells, encode_cells(rows, hash_ngrams(trigrams.astype(np.uint64), 1)) | 1]
        )
        return (
            cells >> bits,
            cells & (1 << bits) - 1,
            np.concatenate([counts, self._trigrams[rows, trigrams]]),
        )

    def sizes(self) -> np.ndarray:
        """Return each chunk's word count, including all scripts, and character count."""
        return np.stack(
            [
                np.bincount(self._stretch_of, minlength=len(self._words)),
                self._trigrams.sum(axis=1),
            ],
            1,
        )


def iter_profiles(
    texts: pa.Array, classifier: CharacterClassifier
) -> Iterator[tuple[np.ndarray, TextProfile]]:
    """Yield profiles of bounded size, each with the source text index of every chunk."""
    buffer, buffer_size = [], 0
    for text_index, text in enumerate(each_text(texts)):
        for chunk, before in _iter_text_chunks(text):
            if buffer_size >= _CHARS_PER_STRETCH:
                yield _build_profile(buffer, classifier)
                buffer, buffer_size = [], 0
            buffer.append((text_index, chunk, before))
            buffer_size += max(len(chunk), len(TRIGRAMS))
    if buffer:
        yield _build_profile(buffer, classifier)


def get_character_shape(character: str) -> str:
    if character.isascii() and not character.isalnum():
        return (
            " "
            if character.encode().isspace()
            else character if character.isprintable() else "*"
        )
    category = unicodedata.category(character)
    shape = _SHAPE_OF_CATEGORY.get(category) or _SHAPE_OF_CATEGORY.get(category[0], "*")
    return "u" if shape == "a" and _UNSPACED_SCRIPT_PATTERN.match(character) else shape


def class_of(character: str) -> str:
    shape = get_character_shape(character)
    if shape == "a" and unicodedata.name(character, "").startswith("LATIN"):
        return "v" if unicodedata.normalize("NFD", character)[0] in _VOWELS else "c"
    return shape if shape in " Aau0" else "." if shape in _PROSE_MARKS else "*"


def _build_profile(
    buffer: list[tuple[int, str, str]], classifier: CharacterClassifier
) -> tuple[np.ndarray, TextProfile]:
    text_indices, chunks, before = map(list, zip(*buffer))
    return np.array(text_indices), TextProfile(chunks, before, classifier)


def _iter_text_chunks(text: str) -> Iterator[tuple[str, str]]:
    """Yield each chunk with its two preceding characters, splitting between words unless one word fills a chunk."""
    start, before = 0, "  "
    while len(text) - start > _CHARS_PER_STRETCH:
        boundary = _LAST_WHITESPACE_PATTERN.match(
            text, start, start + _CHARS_PER_STRETCH
        )
        chunk = text[start : boundary.end() if boundary else start + _CHARS_PER_STRETCH]
        yield chunk, before
        start = start + len(chunk)
        before = (before + chunk)[-2:]
    yield text[start:], before


def _encode_word_shapes(shapes: np.ndarray) -> pa.DictionaryArray:
    keep_mask = (
        (shapes != ord("a"))
        & (shapes != ord("A"))
        & (shapes != ord("u"))
        & (shapes != ord("0"))
    )
    keep_mask[1:] |= shapes[1:] != shapes[:-1]
    words = pc.split_pattern(
        pa.array([shapes[keep_mask].tobytes()], pa.large_string()), " "
    ).flatten()
    return words.filter(pc.not_equal(words, "")).dictionary_encode()
