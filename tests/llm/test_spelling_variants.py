import random
import re
import string
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from forecast_lake.llm import expressions, spelling_variants
from forecast_lake.llm.documents import read_corpus
from forecast_lake.llm.spelling_variants import (
    SortedWordBlock,
    count_words,
    group_variants,
    extract_words,
    find_similar_words,
)
from forecast_lake.workspace import scratch_tables
from tests.llm.corpora import make_documents_df, add_clashing_columns
from tests.support.compare import assert_rows_equal

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize(text):
    return [
        word.translate(ASCII_LOWERCASE_TABLE)
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def is_one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    prefix_len = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and a[prefix_len + (len(a) == len(b)) :] == b[prefix_len + 1 :]


def expected_variants(counts):
    """Group variants by brute force: enumerate single edits of short words and compare long words with all others."""
    alphabet = set("".join(counts))
    neighbors = {}
    parents = {}
    for word, frequency in counts.items():
        splits = [
            (word[:i], word[i + num_deleted :])
            for i in range(len(word) + 1)
            for num_deleted in (0, 1)
            if len(word) < 50
        ]
        candidates = {
            prefix + letter + suffix
            for prefix, suffix in splits
            for letter in ["", *alphabet]
        } or counts
        neighbors[word] = [
            candidate
            for candidate in candidates
            if candidate in counts and is_one_edit_apart(word, candidate)
        ]
        top_neighbor = min(
            neighbors[word],
            key=lambda neighbor: (-counts[neighbor], neighbor),
            default=None,
        )
        parents[word] = (
            top_neighbor
            if top_neighbor is not None and counts[top_neighbor] >= 10 * frequency
            else None
        )

    def find_root(word):
        return word if parents[word] is None else find_root(parents[word])

    return [
        (
            word,
            parents[word],
            find_root(word),
            frequency,
            len(neighbors[word]),
            counts.get(parents[word]),
        )
        for word, frequency in counts.items()
    ]


def create_vocabulary_df(spark, rows):
    return add_clashing_columns(
        spark.createDataFrame(list(rows), "word string, n bigint")
    )


@given(st.sets(st.text("abé😀", max_size=5)), st.text("abé😀", max_size=5))
def test_block_scan_matches_brute_force(words, word):
    block = SortedWordBlock(sorted(words))
    assert [block.words[i] for i in block.near(word)] == [
        w for w in block.words if is_one_edit_apart(w, word)
    ]


def test_block_scan_prunes_prefixes_that_cannot_match():
    class AccessTrackingList(list):
        def __getitem__(self, index):
            accessed_indices.append(index)
            return super().__getitem__(index)

    accessed_indices = []
    block = SortedWordBlock([f"aa{number:04}" for number in range(5000)] + ["zz0001"])
    block.words = AccessTrackingList(block.words)
    assert list(block.near("zz0000")) == [5000] and accessed_indices == [0, 5000]


def test_corpus_variants_match_brute_force(spark, corpus):
    counts = Counter(
        word for doc in corpus["documents"] for word in tokenize(doc["text"])
    )
    expected = expected_variants(
        {
            word: frequency
            for word, frequency in counts.items()
            if len(word) >= 7 and frequency >= 2
        }
    )
    assert any(parent for _, parent, *_ in expected)
    assert_rows_equal(
        group_variants(count_words(extract_words(read_corpus(spark, corpus.path)))),
        expected,
    )


@pytest.mark.parametrize("words_per_list", [3, 10_000])
def test_groups_dense_vocabulary_with_ties_and_long_chains(spark, words_per_list):
    rng = random.Random(1)
    words = [
        "".join(rng.choices("ab￿😀", [9, 9, 1, 1], k=rng.randint(0, 9)))
        for _ in range(1500)
    ]
    counts = {word: rng.choice([1, 1, 10, 10, 99, 100, 1000]) for word in words}
    counts |= {"chain" + "x" * step: 10**step for step in range(19)} | {
        "y" * 30_000: 1,
        "y" * 30_001: 10,
    }
    assert_rows_equal(
        group_variants(
            create_vocabulary_df(spark, counts.items()), words_per_list=words_per_list
        ),
        expected_variants(counts),
    )


def test_block_size_is_bounded_for_words_with_shared_prefix_and_suffix(spark):
    words_df = spark.range(10_000).selectExpr(
        "concat('international', lpad(id, 4, '0'), 'isation') AS word", "1L AS n"
    )
    with scratch_tables(spark) as materialize:
        block_sizes_df = (
            spelling_variants._build_candidate_blocks(words_df, 150, materialize)
            .groupBy("list")
            .count()
        )
        assert block_sizes_df.selectExpr("max(count)").first()[0] <= 150


def test_vocabulary_edge_cases(spark):
    rows = [
        ("colour", 6),
        ("colour", 4),
        ("color", 1),
        (None, 5),
        ("colon", None),
        ("dolor", 0),
    ]
    expected = [
        ("colour", None, "colour", 10, 1, None),
        ("color", "colour", "colour", 1, 1, 10),
    ]
    assert_rows_equal(group_variants(create_vocabulary_df(spark, rows)), expected)
    assert_rows_equal(
        find_similar_words(create_vocabulary_df(spark, rows)),
        [("colour", 10, "color", 1), ("color", 1, "colour", 10)],
    )
    assert_rows_equal(
        group_variants(count_words(extract_words(make_documents_df(spark, [])))), []
    )
    with pytest.raises(ValueError):
        group_variants(create_vocabulary_df(spark, rows), ratio=1)


def test_word_extraction_is_independent_of_chunk_boundaries(spark, monkeypatch):
    texts = [None, "", "-- ÉCOLE×Straße, naïveĀx " * 9 + " " * 50]
    monkeypatch.setattr(expressions, "WORDS_PER_STRETCH", 4)
    assert_rows_equal(
        extract_words(make_documents_df(spark, texts), 1),
        [(2, word) for word in tokenize(texts[2])],
    )
