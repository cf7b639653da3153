import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecast_lake.llm import language_id
from forecast_lake.llm.language_id import fit_language_model, identify_language
from forecast_lake.llm.queries import predicted_languages
from tests.llm.corpora import Corpus, collect_and_check, make_documents_df
from tests.support.compare import assert_rows_equal, collect_rows

TRAINING_SAMPLES = [
    ("en", "The weather will stay warm through the whole of the week."),
    ("de", "Das Wetter bleibt die ganze Woche über schön und trocken."),
    ("ru", "Погода всю неделю останется тёплой и сухой."),
    ("xx", None),
    (None, "Words without a label teach nothing."),
]


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_identifies_language_of_held_out_documents(spark, corpus):
    rows = collect_rows(predicted_languages(spark, corpus.path))
    assert len(rows) == len(corpus["documents"])
    assert all(
        row["held_out"] == is_held_out(row["doc_id"]) and 0 <= row["score"] <= 1
        for row in rows
    )
    predicted = {row["doc_id"]: row["lang_pred"] for row in rows}
    docs_with_id = [doc for doc in corpus["documents"] if doc["doc_id"] is not None]
    assert all(
        (predicted[doc["doc_id"]] == "und") != any(map(str.isalpha, doc["text"] or ""))
        for doc in docs_with_id
    )
    is_correct = [
        predicted[doc["doc_id"]] == doc["lang"]
        for doc in docs_with_id
        if doc["lang"] and is_held_out(doc["doc_id"])
    ]
    assert len(is_correct) > 100 and np.mean(is_correct) > 0.99


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = [
        {
            "doc_id": n,
            "text": "zzz" if is_held_out(n) else "abc",
            "lang": str(is_held_out(n)),
        }
        for n in range(30)
    ]
    rows = collect_rows(
        predicted_languages(spark, Corpus.write(tmp_path, documents=docs).path)
    )
    assert {row["lang_pred"] for row in rows} == {"False"}


def test_prediction_uses_full_text_and_ignores_adjacent_rows(spark):
    model = fit_language_model(
        spark.createDataFrame(TRAINING_SAMPLES, "lang string, text string")
    )
    assert model.languages == ("de", "en", "ru")
    mostly_german = "the warm week " * 20_000 + "die ganze Woche " * 40_000
    texts = ["we", "ПОГОДА", "we", None, "", "1 + 2", mostly_german, "we"]
    rows = collect_and_check(
        identify_language(
            make_documents_df(spark, texts)
            .withColumn("score", F.lit("stale"))
            .coalesce(1),
            model,
        )
    )
    assert [row["lang_pred"] for row in rows] == [
        "en",
        "ru",
        "en",
        "und",
        "und",
        "und",
        "de",
        "en",
    ]
    assert rows[0]["score"] == rows[2]["score"] == rows[7]["score"] < 1


def test_ties_break_alphabetically_and_empty_model_predicts_und(spark):
    train_df = spark.createDataFrame(
        [("b", "same"), ("a", "same")], "lang string, text string"
    )
    docs = make_documents_df(spark, ["same"])
    assert identify_language(docs, fit_language_model(train_df)).select(
        "lang_pred", "score"
    ).first() == ("a", 0.5)
    assert (
        identify_language(docs, fit_language_model(train_df.limit(0))).first()[
            "lang_pred"
        ]
        == "und"
    )


def test_supports_more_languages_than_fit_in_one_broadcast(spark):
    docs = spark.createDataFrame(
        [(f"l{n}", chr(0x4E00 + n) * 5) for n in range(300)], "lang string, text string"
    )
    model = fit_language_model(docs.coalesce(1))
    assert (
        len(model.blocks()) == 2
        and identify_language(docs, model).filter("lang_pred = lang").count() == 300
    )


def hash_ngrams(text):
    """Yield the hash bucket of each character n-gram in the full text, one position at a time."""
    padded = "   " + re.sub(
        "[^a-z\x80-\U0010ffff]+", " ", f" {text} ".lower().replace("ς", "σ")
    )
    for end in range(3, len(padded)):
        hash_value = 0
        for character in reversed(padded[end - 3 : end + 1]):
            hash_value = (
                (hash_value ^ hash_value >> 15 ^ ord(character)) * 0x9E3779B1 % 2**32
            )
            yield hash_value >> 16


@pytest.mark.parametrize(
    "chars_per_piece, block_cells", [(1000, 2**24), (1, 2**16), (7, 2**17)]
)
def test_counts_and_scores_match_naive_bayes_across_chunk_and_block_sizes(
    spark, monkeypatch, chars_per_piece, block_cells
):
    monkeypatch.setattr(language_id, "_CHARS_PER_PIECE", chars_per_piece)
    monkeypatch.setattr(language_id, "MAX_BLOCK_CELLS", block_cells)
    samples = [
        *TRAINING_SAMPLES,
        ("el", "ΟΔΟΣ ΣΟΣ, İ 1234 -- 5678 ... ος"),
        ("en", "We"),
        ("en", None),
        ("de", ""),
    ]
    counts = defaultdict(Counter)
    doc_counts = Counter()
    for lang, text in samples:
        if lang is not None and text is not None:
            counts[lang].update(hash_ngrams(text))
            doc_counts[lang] += 1
    model = fit_language_model(
        spark.createDataFrame(samples, "lang string, text string")
    )
    assert_rows_equal(
        model.counts,
        [(lang, *entry) for lang in counts for entry in counts[lang].items()],
    )

    texts = ["e", "w", "d", "ö е", "ος th"]
    seen_buckets = set().union(*counts.values())
    for text, row in zip(
        texts,
        collect_and_check(identify_language(make_documents_df(spark, texts), model)),
    ):
        features = [bucket for bucket in hash_ngrams(text) if bucket in seen_buckets]
        scores = {
            lang: doc_counts[lang]
            * math.prod(
                (count[bucket] + 0.1) / (count.total() + 6553.6) for bucket in features
            )
            for lang, count in counts.items()
        }
        assert row["lang_pred"] == max(scores, key=scores.get)
        assert row["score"] == pytest.approx(
            max(scores.values()) / sum(scores.values()), rel=1e-3
        )
