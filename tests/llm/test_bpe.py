import struct
import sys
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forecast_lake.llm import bpe
from forecast_lake.llm.batches import BoundedCache
from forecast_lake.llm.bpe import (
    BacktrackingEncoder,
    Vocabulary,
    bpe_decode,
    bpe_encode,
)
from forecast_lake.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from tests.llm.corpora import collect_and_check, make_documents_df, sha256
from tests.support.compare import assert_rows_equal
from tests.support.plans import plan_of

FRAGMENTS = [
    *"aab e=-.0'\n\té日😀",
    "'ll",
    "  ",
    "tion",
    "the",
    "<|endoftext|>",
    " ",
    "\U000323b0",
    "\x1f",
]


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return Tokenizer.from_file(f"{tokenizer_dir}/{BYTE_TOKENIZER}")


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return Vocabulary.load(f"{tokenizer_dir}/{BYTE_TOKENIZER}")


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return BacktrackingEncoder(vocabulary)


def test_documents_match_reference_token_ids_and_round_trip(spark, corpus, library):
    texts = [doc["text"] or "" for doc in corpus["documents"]]
    encodings = library.encode_batch_fast(texts, add_special_tokens=False)
    expected = [
        (
            doc["doc_id"],
            len(tokens),
            sha256(struct.pack(f"<{len(tokens)}I", *tokens.ids)),
            sha256(text),
        )
        for doc, text, tokens in zip(corpus["documents"], texts, encodings)
    ]
    result = bpe_round_trip(spark, corpus.path)
    assert plan_of(result).count("encode_texts(") == 1
    assert_rows_equal(result, expected)


def test_encoding_matches_reference_for_arbitrary_text(encoder, library):
    @settings(max_examples=500, deadline=None)
    @given(st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join))
    def check(text):
        assert (
            encoder.encode(text).tolist()
            == library.encode(text, add_special_tokens=False).ids
        )

    check()


def test_encoding_matches_reference_across_unicode_blocks(encoder, library):
    code_points = (
        cp for cp in range(0, sys.maxunicode, 61) if not 0xD800 <= cp < 0xE000
    )
    text = "".join(f"{chr(cp)}'s " for cp in code_points)
    assert (
        encoder.encode(text).tolist()
        == library.encode(text, add_special_tokens=False).ids
    )


def test_encoding_matches_reference_for_every_bmp_character(encoder, library):
    text = "".join(
        f"{chr(cp)}'s  {chr(cp)}1" for cp in range(0x10000) if not 0xD800 <= cp < 0xE000
    )
    assert (
        encoder.encode(text).tolist()
        == library.encode(text, add_special_tokens=False).ids
    )


def test_pair_cache_eviction_within_a_pretoken_does_not_change_tokens(
    vocabulary, library, monkeypatch
):
    monkeypatch.setattr(bpe, "_REMEMBERED_PAIRS", 3)
    text = "Donaudampfschifffahrtsgesellschaft 3.14159265358979 ======-====="
    assert (
        BacktrackingEncoder(vocabulary).encode(text).tolist()
        == library.encode(text, add_special_tokens=False).ids
    )


def test_decoding_matches_reference_for_invalid_ids(spark, vocabulary, library):
    rows = [[], [50256, 13], [127], [64, 8582, 65], [99_999, 64]]
    ids_df = spark.createDataFrame(
        enumerate([*rows, None, [None, -1, 64]]), "row int, ids array<int>"
    )
    expected = [library.decode(row, skip_special_tokens=False) for row in rows] + [
        "",
        "a",
    ]
    assert_rows_equal(
        ids_df.select("row", bpe_decode("ids", vocabulary)), enumerate(expected)
    )


def test_other_columns_pass_through(spark, vocabulary):
    docs = make_documents_df(spark, ["Hello world", None]).withColumn(
        "ids", bpe_encode("text", vocabulary)
    )
    assert [row["ids"] for row in collect_and_check(docs)] == [[15496, 995], []]


def test_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(f"{tokenizer_dir}/{WORD_TOKENIZER}")


def test_cache_stays_within_capacity():
    squares = BoundedCache(lambda number: number**2, capacity=3)
    assert [squares[number] for number in range(10)] == [
        number**2 for number in range(10)
    ]
    assert len(squares) <= 3


@pytest.mark.parametrize(
    "text",
    ["-" * 200_000, "a," * 100_000, "日本語。" * 40_000],
    ids=["run", "marks", "unspaced"],
)
def test_peak_memory_is_bounded_for_long_text_without_spaces(encoder, library, text):
    tracemalloc.start()
    ids = encoder.encode(text)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 40 * len(text.encode())
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
