import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from forecast_lake.llm import expressions
from forecast_lake.llm.collocations import (
    PhraseGraph,
    build_phrase_graph,
    score_phrases,
    get_top_phrases,
)
from forecast_lake.llm.definitions import PHRASE_COLLOCATIONS_SQL
from forecast_lake.llm.queries import phrase_collocations
from tests.llm.corpora import add_clashing_columns
from tests.support.compare import assert_rows_equal


def extract_ngrams(words, lengths):
    return [
        tuple(words[i : i + length])
        for length in lengths
        for i in range(len(words) - length + 1)
    ]


def expected_collocations(docs, longest=3, min_count=10, top=2000):
    """Yield the expected collocations by brute-force counting of n-grams of every length."""
    counts_by_lang = defaultdict(Counter)
    for lang, text in docs:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            counts_by_lang["und" if lang is None else lang].update(
                extract_ngrams(re.findall("[^ \t]+", segment), range(1, longest + 1))
            )
    for lang, counts in counts_by_lang.items():
        candidates = {
            phrase: count
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= min_count
        }
        subsumed = {
            part
            for p, count in candidates.items()
            for part in extract_ngrams(p, range(2, len(p)))
            if 2 * count >= counts[part]
        }
        total_words, rows = (
            sum(count for phrase, count in counts.items() if len(phrase) == 1),
            [],
        )
        for phrase in candidates.keys() - subsumed:
            count, split_counts = counts[phrase], [
                (counts[phrase[:i]], counts[phrase[i:]]) for i in range(1, len(phrase))
            ]
            left, right = min(
                split_counts,
                key=lambda pair: 10**6 * count * count // (pair[0] * pair[1]),
            )
            rows.append(
                (
                    " ".join(phrase),
                    count,
                    left,
                    right,
                    total_words,
                    10**6 * count * count // (left * right),
                )
            )
        rows.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(rows[:top], 1))


def create_documents_df(spark, docs):
    return add_clashing_columns(spark.createDataFrame(docs, "lang string, text string"))


def test_collocations_match_brute_force(spark, corpus):
    expected = list(
        expected_collocations((doc["lang"], doc["text"]) for doc in corpus["documents"])
    )
    assert len(expected) > 500
    result = phrase_collocations(spark, corpus.path)
    assert_rows_equal(result, expected)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus.path}/documents.parquet/*").create_view("documents")
        assert_rows_equal(result, conn.sql(PHRASE_COLLOCATIONS_SQL).fetchall())


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_handles_overlaps_ties_mixed_separators_and_chunk_boundaries(
    spark, monkeypatch, longest
):
    monkeypatch.setattr(expressions, "WORDS_PER_STRETCH", 5)
    rng = random.Random(longest)
    separators = [" "] * 12 + ["  ", "\t", " \t ", ".", ", ", "\x0b", "\r\n"]
    words = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "😀",
        "￿",
        "x\xa0y",
        "-",
        "one two three four five six",
    ]
    texts = [
        "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(40))
        )
        for _ in range(90)
    ]
    docs = [(rng.choice(["en", "", "und", None]), text) for text in texts]
    docs += [
        ("la", "la " * 30),
        (None, None),
        ("no", ""),
        *[("twice", f"p{n} q{n}") for n in range(50)] * 2,
    ]
    graph = build_phrase_graph(create_documents_df(spark, docs), longest, min_count=2)
    assert_rows_equal(
        get_top_phrases(score_phrases(graph), 40),
        expected_collocations(docs, longest, min_count=2, top=40),
    )


def test_compacts_repeated_passages_into_paths_split_at_junctions(spark):
    passage = " ".join(f"w{i}" for i in range(70))
    graph = build_phrase_graph(
        create_documents_df(
            spark, [("en", f"{passage}. a b c d e f g")] * 3 + [("en", "d e")]
        ),
        min_count=3,
    )
    assert_rows_equal(
        graph.paths, [("en", passage, 3), ("en", "a b c d e", 3), ("en", "d e f g", 3)]
    )
    junctions = [("w0 w1", 3), ("w68 w69", 3), ("a b", 3), ("d e", 4), ("f g", 3)]
    assert_rows_equal(graph.nodes.filter("phrase LIKE '% %'").drop("lang"), junctions)


def test_scores_are_exact_beyond_64_bits(spark):
    count = 3 * 10**15
    left = 3 * 10**15 + 1
    right = 6 * 10**15

    def make_counts_df(*rows):
        return spark.createDataFrame(
            [("en", *row) for row in rows], "lang string, phrase string, count bigint"
        )

    graph = PhraseGraph(
        2,
        make_counts_df(("x y", count)),
        make_counts_df(("x", left), ("y", right), ("", left + right)),
    )
    assert_rows_equal(
        score_phrases(graph), [("en", "x y", count, left, right, left + right, 499_999)]
    )


def test_input_without_rows_or_words_returns_no_phrases(spark, empty_corpus):
    assert_rows_equal(
        score_phrases(
            build_phrase_graph(
                create_documents_df(spark, [(None, None), ("en", " ?! ")])
            )
        ),
        [],
    )
    assert_rows_equal(phrase_collocations(spark, empty_corpus.path), [])
