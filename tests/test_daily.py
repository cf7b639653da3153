"""End-to-end tests of the daily loads against naive reference implementations."""

from collections import Counter

from forecast_lake.plans import daily, recovery
from forecast_lake.plans.crawl import live_daily_crawl
from tests.support import naive_payloads as naive
from tests.support.compare import assert_rows_equal
from tests.support.naive_pages import (
    parse_country_names,
    get_latest_attempts,
    parse_city_page,
    scrape,
    slug,
)


def test_daily_load_first_country(spark, lake):
    assert_rows_equal(
        daily.daily_load_first_country(spark, lake.path),
        naive.expected_daily_strict(lake, 1, max_city=255),
    )


def test_daily_load_thirty_countries(spark, lake):
    assert_rows_equal(
        daily.daily_load_thirty_countries(spark, lake.path),
        naive.expected_daily_strict(lake, 30),
    )


def test_daily_load_continent(spark, lake):
    assert_rows_equal(
        daily.daily_load_continent(spark, lake.path),
        naive.expected_daily_continent(lake),
    )


def test_daily_load_wide(spark, lake):
    assert_rows_equal(
        daily.daily_load_wide(spark, lake.path), naive.expected_daily_wide(lake)
    )


def test_dry_run_reports_all_rejects(spark, lake):
    pages = get_latest_attempts(lake["city_pages"], "slug", "page_id")
    expected = set()
    for index_page, (outcome, _), listings in scrape(lake):
        run_id = index_page["run_id"]
        if outcome != "ok":
            expected.add((run_id, "run", None, None, outcome))
            continue
        for name in parse_country_names(index_page):
            page = pages.get((run_id, slug(name)))
            expected.add(
                (
                    run_id,
                    "page",
                    slug(name),
                    page and page["page_id"],
                    parse_city_page(page)[1],
                )
            )
        for listing in listings:
            if naive.get_routed_continents(lake, listing["country"]):
                response = naive.get_latest_response(lake, listing)
                verdict, _ = naive.validate_response(response, "wide")
                expected.add(
                    (
                        run_id,
                        "response",
                        listing["city"],
                        response and response["response_id"],
                        verdict,
                    )
                )
    assert_rows_equal(
        daily.daily_load_rejects(spark, lake.path),
        [row for row in expected if row[-1] not in (None, "ok")],
    )


def test_replayed_crawl_loads_wide_table(spark, lake):
    assert_rows_equal(
        live_daily_crawl(spark, lake.path), naive.expected_daily_wide(lake)
    )


def test_missed_days_are_not_backfilled(spark, lake):
    run_dates = [page["run_date"] for page in lake["index_pages"]]
    expected = [
        row
        for row in naive.expected_daily_continent(lake)
        if row["run_date"] in (min(run_dates), max(run_dates))
    ]
    assert_rows_equal(recovery.daily_load_no_catchup(spark, lake.path), expected)


def test_resumed_load_matches_uninterrupted_load(spark, lake, out):
    expected_rows = naive.expected_daily_wide(lake)
    counts_by_run = Counter(row["run_id"] for row in expected_rows)
    expected_states = []
    for index_page, (outcome, _), _ in scrape(lake):
        loaded_count = counts_by_run[index_page["run_id"]]
        state = "failed" if outcome != "ok" else "loaded" if loaded_count else "empty"
        expected_states.append(
            (index_page["run_id"], index_page["run_date"], state, loaded_count)
        )
    assert_rows_equal(
        recovery.daily_load_resume(spark, lake.path, out), expected_states
    )
    assert_rows_equal(
        spark.read.parquet(f"{out}/forecasts").drop("batch"), expected_rows
    )
