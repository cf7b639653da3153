import datetime as dt
import random
import re

import pytest

from forecast_lake.llm import url_filters
from forecast_lake.llm.url_filters import (
    flag_blocked_captures,
    build_validity_intervals,
)
from tests.llm.corpora import collect_and_check, add_clashing_columns
from tests.support.compare import assert_rows_equal
from tests.support.plans import plan_of

ENTRIES_SCHEMA = "list_name string, domain string, path string, listed boolean, effective_at timestamp_ntz"
CAPTURES_SCHEMA = "page_id bigint, url string, fetched_at timestamp_ntz"
# This hour falls in the daylight saving time gap of the session time zone.
START_TIME = dt.datetime(2024, 3, 10, 2)


def make_timestamp(**offset):
    return START_TIME + dt.timedelta(**offset)


def classify_test_captures(spark, captures, entries):
    captures = add_clashing_columns(spark.createDataFrame(captures, CAPTURES_SCHEMA))
    return flag_blocked_captures(
        captures, spark.createDataFrame(entries, ENTRIES_SCHEMA)
    )


def test_builds_validity_intervals_from_blocklist_entries(spark):
    entries = [
        ("spam", " A.Example. ", None, True, make_timestamp(days=0)),
        ("spam", "a.example", "/", False, make_timestamp(days=400)),
        ("spam", "a.example", "", False, make_timestamp(days=500)),
        ("spam", "a.example", "", True, make_timestamp(days=500)),
        ("spam", "a.example", "", True, make_timestamp(days=500)),
        (None, "a.example", "/x/y/", True, make_timestamp(days=1)),
        ("spam", "b.example", "", False, make_timestamp(days=1)),
        ("spam", None, "", True, make_timestamp(days=1)),
        ("spam", "c.example", "", None, make_timestamp(days=1)),
        ("spam", "c.example", "", True, None),
    ]
    expected = [
        ("spam", "a.example", "", make_timestamp(days=0), make_timestamp(days=400)),
        ("spam", "a.example", "", make_timestamp(days=500), None),
        ("", "a.example", "x/y", make_timestamp(days=1), None),
    ]
    assert_rows_equal(
        build_validity_intervals(spark.createDataFrame(entries, ENTRIES_SCHEMA)),
        expected,
    )


def test_matches_whole_domain_labels_and_path_segments(spark):
    entries = [
        ("spam", "bad.example", None, True, make_timestamp(days=0)),
        ("adult", "mixed.example", "/x", True, make_timestamp(days=0)),
    ]
    expected_by_url = {
        "https://bad.example": True,
        " HTTP://user:pw@WWW.Bad.Example.:8080/a?b#c": True,
        "bad.example/no-scheme": True,
        "https://" + "a." * 5000 + "bad.example/" + "b/" * 5000: True,
        "https://notbad.example/": False,
        "https://bad.example.org/": False,
        "https://bad.example@good.example/?u=http://bad.example": False,
        "https://mixed.example//x/y": True,
        "https://mixed.example/x?page=2": True,
        "https://mixed.example/xy": False,
        "https://mixed.example/X": False,
        "http://[::1]:80/": False,
        "": False,
        None: False,
    }
    rows = [
        (page_id, url, make_timestamp(days=1))
        for page_id, url in enumerate(expected_by_url)
    ] + [(98, "https://bad.example", None)] * 2
    flagged_df = classify_test_captures(spark, rows, entries)
    assert [row["blocked"] for row in collect_and_check(flagged_df, "page_id")] == [
        *expected_by_url.values(),
        False,
        False,
    ]
    assert not re.search("EvalPython|Arrow|NestedLoop", plan_of(flagged_df))


@pytest.mark.parametrize("broadcast_limit", [10**9, 0])
def test_blocking_rules_match_changelog_replay(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(url_filters, "MAX_BROADCAST_BYTES", broadcast_limit)
    rng = random.Random(5)
    effective_times = [
        make_timestamp(
            microseconds=rng.choice([-1, 1]) * rng.randrange(10 ** rng.randint(0, 16))
        )
        for _ in range(300)
    ]
    rules = [
        (name, domain, path)
        for name in "ab"
        for domain in ("x.example", "w.x.example")
        for path in ("", "p")
    ]
    entries = [
        (*rng.choice(rules), rng.random() < 0.5, effective_at)
        for effective_at in effective_times
    ]
    url_parts = [
        (rng.choice(["x.example", "w.x.example", "y.example"]), rng.choice("pq"))
        for _ in range(900)
    ]
    fetch_times = [
        effective_at + dt.timedelta(microseconds=offset)
        for effective_at in effective_times
        for offset in (-1, 0, 1)
    ]

    def find_active_rules(host, path_segment, fetched_at):
        for name, domain, path in sorted(rules):
            changelog = [
                (effective_at, listed)
                for *rule, listed, effective_at in entries
                if rule == [name, domain, path] and effective_at <= fetched_at
            ]
            if (
                host.endswith(domain)
                and path in ("", path_segment)
                and changelog
                and max(changelog)[1]
            ):
                yield {
                    "list_name": name,
                    "domain": domain,
                    "path": path,
                    "valid_from": max(changelog)[0],
                }

    rows = [
        (page_id, f"https://{host}/{path_segment}/1", fetched_at)
        for page_id, ((host, path_segment), fetched_at) in enumerate(
            zip(url_parts, fetch_times)
        )
    ]
    flagged_df = classify_test_captures(spark, rows, entries)
    expected = [
        list(find_active_rules(*parts, fetched_at))
        for parts, fetched_at in zip(url_parts, fetch_times)
    ]
    assert [
        row["blocked_by"] for row in collect_and_check(flagged_df, "page_id")
    ] == expected


def test_handles_empty_captures_or_blocklist(spark):
    captures_df = spark.sql(
        "SELECT NULL::BIGINT, 'http://a.example', TIMESTAMP '2024-03-10 02:00:00Z'"
    )
    captures_df = captures_df.toDF("page_id", "url", "fetched_at")
    entries_df = spark.createDataFrame(
        [("spam", "a.example", "", True, make_timestamp(days=0))], ENTRIES_SCHEMA
    )
    assert flag_blocked_captures(captures_df, entries_df).first()["blocked"]
    assert (
        flag_blocked_captures(captures_df, entries_df.limit(0)).first()["blocked_by"]
        == []
    )
    assert flag_blocked_captures(captures_df.limit(0), entries_df).isEmpty()
