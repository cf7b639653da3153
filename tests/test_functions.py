"""Example-based and property-based tests for column functions and row-level helpers."""

import datetime as dt
import html
import random
from urllib.parse import quote_plus

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecast_lake.functions import times
from forecast_lake.functions.csv_text import split_fields, split_records
from forecast_lake.functions.graphs import label_connected_components
from forecast_lake.functions.html_tables import read_table_rows
from forecast_lake.functions.json_paths import count_paths
from forecast_lake.functions.text import parse_population, slugify
from forecast_lake.functions.urls import encode_query_value
from tests.support import naive_pages
from tests.support.awkward import csv_text


def evaluate(spark, column_fn, values, sql_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {sql_type}")
    return [row[0] for row in df.select(column_fn("value")).collect()]


def random_texts(alphabet, count, seed=0):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(count)]


@pytest.mark.parametrize(
    "markup, rows",
    [
        (
            "<tr><th>a<!-- <td>x</td> -->b</th><td><script>'</td>'</script>c</td></tr>",
            [("ab", "c")],
        ),
        (
            '<tr><th><img alt="a > b">x<br></th><td>1 < 2 &lt; &#51;</td></tr>',
            [("x", "1 < 2 < 3")],
        ),
        ("<tr><th>a<td>b</tr><tr><td/></tr>", [("ab", "b"), (None, "")]),
        (
            "<tr><td><table><tr><th>in</th><td>side</td></tr></table></td></tr>",
            [("in", "inside"), ("in", "side")],
        ),
        ("<tr><th>a</b></th></div><tr><th>outside</th></tr>", [("a", None)]),
        ('<tr><th>a</th><td class="cut', [("a", None)]),
        ("<tr>", [(None, None)]),
        pytest.param(
            f"<tr><td>&#{'1' * 5000};</td></tr>",
            [(None, "\ufffd")],
            id="endless character number",
        ),
        ("<tr data-href=/c/x/><th>A</th><td a=b />1</td></tr>", [("A", "")]),
        ("</tbody><tbody><tr><td>second body</td></tr>", []),
    ],
)
def test_parses_malformed_html(markup, rows):
    assert read_table_rows(f"<div><table><tbody>{markup}") == rows


@pytest.mark.parametrize(
    "attributes, matches",
    [
        ("class=x", True),
        ("CLASS = 'a\nx'", True),
        ('class="x-y X"', False),
        ("title='class=x' data-class=x", False),
    ],
)
def test_css_class_matches_whole_tokens_only(attributes, matches):
    assert (
        bool(
            read_table_rows(
                f"<table {attributes}><tbody><tr></tr></tbody></table>", "x"
            )
        )
        == matches
    )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.text(), st.text())))
def test_html_table_round_trip(rows):
    markup = "".join(
        f"<tr><th>{html.escape(th)}</th><td>{html.escape(td)}</td></tr>"
        for th, td in rows
    )
    assert read_table_rows(f"<table><tbody>{markup}</tbody></table>") == [
        (th.strip(), td.strip()) for th, td in rows
    ]


HTML_FRAGMENTS = [
    f"<{slash}{tag}>"
    for tag in ("table", "TBODY", "tr", "th", "td", "div")
    for slash in ("", "/")
]
HTML_FRAGMENTS += ["<tr>", "<td>", "<td/>", "<br>", "a", " ", "&amp;"]
HTML_FRAGMENTS += ["<!-- <tr> -->", "<script>'<td>'</script>", "<b title='>'>"]
HTML_FRAGMENTS += [
    "<tr href=/c/x/>",
    "<td a=/>",
    "<td a='b'/>",
    "<th a=b />",
    "<th a/>",
]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40))
def test_tag_soup_parsing_matches_reference_tree_parser(tokens):
    page = "<div><table><tbody>" + "".join(tokens)
    assert read_table_rows(page) == naive_pages.table_rows(page)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_connected_components_are_labeled_by_min_node_id(edges):
    expected = list(range(20))
    for left, right in edges:
        low, high = sorted((expected[left], expected[right]))
        expected = [low if root == high else root for root in expected]
    assert (
        label_connected_components(
            *np.array(edges, dtype=int).reshape(-1, 2).T, 20
        ).tolist()
        == expected
    )


def test_count_paths_handles_deeply_nested_json():
    counts = count_paths(f'{{"a":{"[" * 12_000}1{"]" * 12_000},"b":null}}')
    assert (
        len(counts) == 12_002
        and counts["a" + "[]" * 12_000, "number"] == counts["b", "null"] == 1
    )
    assert not count_paths(f'{{"a":{"[" * 12_000}}}')


def test_slugify_and_encode_query_value(spark):
    names = random_texts(" \n\t\u00a0\u3000\u200b\x1fAÉİΣß'*~+%𠮟", 500)
    assert evaluate(spark, slugify, names) == [naive_pages.slug(name) for name in names]
    assert evaluate(spark, encode_query_value, names) == [
        quote_plus(name) for name in names
    ]


def test_parse_population(spark):
    valid = {"0": 0, "0450": 450, "1,204,300": 1204300, "999,999,999,999": 10**12 - 1}
    invalid = [
        "",
        "1,20",
        "1204,300",
        "1" * 13,
        "5\n",
        " 5",
        "~5,000",
        "5,000[1]",
        "0.02M",
        "١",
        None,
    ]
    assert evaluate(spark, parse_population, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * 11,
    ]


def test_epoch_conversion_uses_utc_regardless_of_session_timezone(spark):
    epochs = [1710037800, 0, -1, times.MIN_EPOCH, times.MAX_EPOCH]
    timestamps = [
        dt.datetime(1970, 1, 1) + dt.timedelta(seconds=epoch) for epoch in epochs
    ]

    def round_trip(epoch):
        return times.date_hour_to_epoch(*times.epoch_to_date_hour(epoch))

    assert evaluate(spark, times.epoch_to_datetime_text, epochs, "bigint") == list(
        map(str, timestamps)
    )
    assert evaluate(spark, round_trip, epochs, "bigint") == epochs


def test_csv_round_trip_preserves_fields(spark):
    files = [
        [random_texts('a, "\r\n\\', 1 + n % 4, seed=9 * n + i) for i in range(n % 5)]
        for n in range(300)
    ]
    files.append([['"",\n' * 200_000, "x" * 1_000_000], ["after"] * 50_000])
    contents = list(map(csv_text, files))
    assert (
        evaluate(
            spark,
            lambda content: F.transform(split_records(content), split_fields),
            contents,
        )
        == files
    )
