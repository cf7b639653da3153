import re
from collections import defaultdict

import pytest

from forecast_lake.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_overlaps,
    mark_contamination,
    measure_contamination,
)
from forecast_lake.llm.documents import read_corpus
from forecast_lake.llm.queries import benchmark_contamination
from forecast_lake.operators import joins
from tests.llm.corpora import (
    LEAKED_SENTENCE,
    collect_and_check,
    make_documents_df,
    sha256,
    add_clashing_columns,
)
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.plans import get_columns_per_exchange, plan_of


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def test_contamination_matches_brute_force(spark, corpus, written):
    item_ids_by_ngram = defaultdict(set)
    for item in corpus["benchmark"]:
        words = tokenize(item["text"])
        for i in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[tuple(words[i : i + 10])].add(item["item_id"])
    lengths = set(map(len, item_ids_by_ngram))

    def build_expected_row(doc):
        words = tokenize(doc["text"])
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if matched_ids := item_ids_by_ngram.get(tuple(words[i : i + length])):
                    hit_positions.update(range(i, i + length))
                    item_ids |= matched_ids - {None}
        return (
            doc["doc_id"],
            len(words),
            len(hit_positions),
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids)))),
            bool(hit_positions),
        )

    result = benchmark_contamination(spark, corpus.path)
    assert_rows_equal(result, map(build_expected_row, corpus["documents"]))
    plans = "".join(plan_of(df, "formatted") for df in (*written, result))
    assert not re.search("Python|Arrow", plans)
    assert len(re.findall("ReadSchema: struct<doc_id:bigint,text", plans)) == 1


@pytest.mark.parametrize("max_block_bytes", [10**6, 500])
def test_measure_contamination_matches_mark_contamination(spark, max_block_bytes):
    docs = make_documents_df(
        spark,
        [
            None,
            "",
            "?",
            "two words",
            "word",
            LEAKED_SENTENCE,
            "x " * 128,
            "x " * 125 + f"{LEAKED_SENTENCE} two words",
        ],
    )
    docs = docs.union(docs.filter("doc_id IN (0, 5)")).replace(3, None, "doc_id")
    benchmark = spark.sql(
        f"SELECT * FROM VALUES (7L, '{LEAKED_SENTENCE}'), (8L, 'Two words') AS items(item_id, text)"
    )
    metrics_df = measure_contamination(docs, benchmark, max_block_bytes=max_block_bytes)
    assert_rows_equal(
        metrics_df,
        collect_rows(
            mark_contamination(docs, find_overlaps(docs, benchmark)).select(
                metrics_df.columns
            )
        ),
    )
    assert (
        metrics_df.count() == 10
        and measure_contamination(docs.limit(0), benchmark).isEmpty()
    )


@pytest.mark.parametrize("max_block_bytes", [10**6, 700])
def test_removes_contaminated_spans_or_drops_documents(spark, max_block_bytes):
    texts = [
        f"¿ Before, {LEAKED_SENTENCE}! After.",
        None,
        "",
        "Nothing to see.",
        f"- {LEAKED_SENTENCE} - x - {LEAKED_SENTENCE}",
    ]
    docs = make_documents_df(spark, texts)
    benchmark = spark.sql(f"SELECT 7L AS item_id, '{LEAKED_SENTENCE}' AS text")
    overlaps = find_overlaps(docs, benchmark, max_block_bytes=max_block_bytes)
    cleaned_df = remove_contaminated_spans(docs, overlaps)
    assert [row["text"] for row in collect_and_check(cleaned_df)] == [
        "¿ Before, After.",
        None,
        "",
        "Nothing to see.",
        "- x - ",
    ]
    uncontaminated_df = drop_contaminated(docs, overlaps)
    assert [row["doc_id"] for row in collect_and_check(uncontaminated_df)] == [1, 2, 3]
    assert cleaned_df.columns == uncontaminated_df.columns == docs.columns


def test_finds_ngram_at_every_offset_in_long_texts(spark):
    words = [f"w{i}" for i in range(300)]
    docs = make_documents_df(
        spark,
        [
            "x " * offset + " ".join(words[offset : offset + 10])
            for offset in range(291)
        ],
    )
    overlaps = find_overlaps(
        docs, spark.sql(f"SELECT 7L AS item_id, '{' '.join(words)}' AS text")
    )
    hits = [
        row["hit_words"]
        for row in collect_and_check(mark_contamination(docs, overlaps))
    ]
    assert hits == [list(range(offset, offset + 10)) for offset in range(291)]


def test_empty_benchmark_flags_no_contamination(spark):
    docs = make_documents_df(spark, [LEAKED_SENTENCE]).selectExpr(
        "*", "'stale' AS contaminated"
    )
    overlaps = find_overlaps(docs, spark.sql("SELECT 7L AS item_id, '' AS text"))
    (row,) = collect_and_check(mark_contamination(docs, overlaps))
    assert (row["n_words"], row["hit_words"], row["item_ids"], row["contaminated"]) == (
        16,
        [],
        [],
        False,
    )


@pytest.mark.parametrize("max_keys", [1000, 0], ids=["hashes", "filter"])
def test_shuffles_only_candidates_when_overlaps_exceed_broadcast_limit(
    spark, corpus, monkeypatch, max_keys
):
    docs = add_clashing_columns(read_corpus(spark, corpus.path))
    overlaps = find_overlaps(docs, read_corpus(spark, corpus.path, "benchmark"))
    expected = collect_rows(remove_contaminated_spans(docs, overlaps))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", max_keys)
    cleaned_df = remove_contaminated_spans(docs, overlaps)
    assert sum("text" in names for names in get_columns_per_exchange(cleaned_df)) == 1
    pre_shuffle_plan = (
        plan_of(cleaned_df)
        .partition("Exchange hashpartitioning")[2]
        .partition("FileScan")[0]
    )
    assert "LeftSemi" in pre_shuffle_plan
    assert_rows_equal(cleaned_df, expected)
