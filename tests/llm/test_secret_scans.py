"""Tests for secret detection and redaction. All credentials are fake test values."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecast_lake.llm import secret_scans
from forecast_lake.llm.queries import secret_spans
from forecast_lake.llm.secret_scans import (
    BASE_RULES,
    FORMAT_RULES,
    Rule,
    find_secrets,
    redact_secrets,
    build_trigram_index,
)
from forecast_lake.llm.trigram_queries import MATCH_ALL, build_trigram_query
from tests.llm.corpora import collect_and_check, make_documents_df, sha256
from tests.support.compare import assert_rows_equal
from tests.support.plans import plan_of

PLAIN_RULES = [
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]+", 0, 32),
]
PATTERNS = st.recursive(
    st.sampled_from(
        [
            "a",
            "B",
            "abc",
            "cab",
            "[ab]",
            "[^a]",
            "[a-c]",
            ".",
            "é",
            r"\b",
            "(?=a)",
            "(?i:Abc)",
        ]
    ),
    lambda children: st.lists(children, min_size=2, max_size=4).map("".join)
    | st.tuples(children, children).map("({0[0]}|{0[1]})".format)
    | st.tuples(children, st.sampled_from(["?", "*", "+", "{2}", "{1,3}?"])).map(
        "(?:{0[0]}){0[1]}".format
    ),
    max_leaves=6,
)


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(subquery, text) for subquery in query.parts
    )


def expected_secret_spans(text, rules):
    matches = (
        (rule_idx, rule, m)
        for rule_idx, rule in enumerate(rules)
        for m in re.finditer(rule.pattern, text or "", re.ASCII)
    )
    spans = [
        (m.start(), rule_idx, m.end(), rule.kind)
        for rule_idx, rule, m in matches
        if len(m[rule.group]) >= rule.min_length
    ]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]


def test_secret_spans_match_full_scan(spark, corpus):
    def build_expected_row(doc):
        counts = (
            len(expected_secret_spans(doc["text"], [rule])) for rule in PLAIN_RULES
        )
        base_spans, all_spans = (
            ",".join(expected_secret_spans(doc["text"], rules))
            for rules in (PLAIN_RULES, [*PLAIN_RULES, *FORMAT_RULES])
        )
        return doc["doc_id"], *counts, sha256(base_spans), all_spans

    result_df = secret_spans(spark, corpus.path)
    assert_rows_equal(result_df, map(build_expected_row, corpus["documents"]))
    assert not re.search("Python|Arrow", plan_of(result_df))


@settings(max_examples=400, deadline=None)
@given(
    PATTERNS,
    st.lists(st.sampled_from(["a", "B", "abc", "cab", "b", "é", " "]), max_size=8).map(
        "".join
    ),
)
def test_trigram_query_has_no_false_negatives(pattern, text):
    for match in re.finditer(pattern, text):
        assert matches_query(build_trigram_query(pattern), match[0])


def test_base_rule_queries_require_expected_trigrams():
    assign_query, access_query, hex_query = (
        build_trigram_query(rule.pattern) for rule in BASE_RULES
    )
    assert access_query.trigrams() == {"aki", "kia"} and hex_query == MATCH_ALL
    assert (
        matches_query(assign_query, "APIKEY")
        and matches_query(assign_query, "api_key")
        and not matches_query(assign_query, "api key, tokn, passw")
    )


@pytest.mark.parametrize(
    "pattern", r"abc|x (abc)? \Qabc\E [a[bcd]]efg [a-z&&[^b]]cde (?iu)kkk a\vb".split()
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_prebuilt_index_determines_candidate_documents(spark):
    access_key = "AKIA" + "X" * 16
    docs_df = make_documents_df(
        spark, [f"é {access_key}", f"{access_key} {'a' * 32}", "ab", None]
    )
    postings_df = build_trigram_index(docs_df)
    assert postings_df.filter("key.doc_id = 0").count() == 8
    rows = collect_and_check(
        find_secrets(docs_df, BASE_RULES, postings_df.filter("key.doc_id != 1"))
    )
    spans = [[tuple(span.values()) for span in row["secrets"]] for row in rows]
    assert spans == [[("access", 2, 22)], [("hex", 21, 53)], [], []]
    assert (
        find_secrets(docs_df, BASE_RULES[2:]).filter("size(secrets) > 0").count() == 1
    )


def test_overlapping_secrets_get_one_placeholder(spark):
    access_key = "AKIA" + "X" * 16
    texts = [
        f'😀 token = "{"0a" * 20}" and {access_key}',
        f"{access_key}{'f' * 32} é {access_key}.",
        "token=short",
        "",
        None,
    ]
    redacted_df = redact_secrets(make_documents_df(spark, texts), placeholder="<>")
    assert [row["text"] for row in collect_and_check(redacted_df)] == [
        '😀 <>" and <>',
        "<> é <>.",
        "token=short",
        "",
        None,
    ]


def test_redacts_secrets_across_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr(secret_scans, "_CHARS_INDEXED_AT_ONCE", 7)
    monkeypatch.setattr(secret_scans, "_CHARS_PER_PIECE", 5)
    paddings = ["😀\né"[: shift % 4] + "." * (shift // 4 * 3) for shift in range(16)]
    docs_df = make_documents_df(
        spark,
        [f"{pad} AKIA{'X' * 16} {pad} PassWord=abcdefgh {pad}" for pad in paddings],
    )
    redacted_rows = collect_and_check(redact_secrets(docs_df, placeholder="<>"))
    assert [row["text"] for row in redacted_rows] == [
        f"{pad} <> {pad} <> {pad}" for pad in paddings
    ]


def test_redacts_multi_megabyte_text_with_many_secrets(spark):
    docs_df = spark.range(1).selectExpr(
        "id", "repeat(repeat('é -', 300) || ' token=abcdefgh ', 10000 + int(id))"
    )
    redacted_df = redact_secrets(docs_df.toDF("doc_id", "text"), placeholder="<>")
    assert redacted_df.selectExpr("sha2(text, 256)").first()[0] == sha256(
        ("é -" * 300 + " <> ") * 10_000
    )
