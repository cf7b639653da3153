"""Test rate limiting, API key redaction, request failures and restarts. No test opens a network connection."""

import datetime as dt

import pytest

from forecast_lake import schemas
from forecast_lake.plans.crawl import (
    ResponseIngestor,
    crawl_and_load,
    fetch_and_land,
    create_replay_service,
)
from forecast_lake.plans.daily import FIRST_COUNTRY, DailyLoad, LandedResponses
from forecast_lake.sinks.tables import AppendTable
from forecast_lake.sources.fetch import land_responses
from forecast_lake.sources.lake import read_table
from forecast_lake.sources.services import Service
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.naive_pages import parse_country_names, scrape, slug
from tests.support.plans import get_columns_per_exchange

# Dummy key, not a real credential.
API_KEY = "test key/0123456789"


def create_echo_service(**overrides):
    def transport(url, request):
        if request.get("city") == "Down":
            raise OSError(f"no route for {url}")
        return 200 if url.endswith("appid=test+key%2F0123456789") else 401, url

    return Service(
        transport,
        **{"requests_per_second": 1000, "senders": 2, "key": API_KEY} | overrides,
    )


def create_listings_df(spark, *cities):
    return spark.createDataFrame(
        [(1, dt.date(2024, 3, 1), city) for city in cities],
        ["run_id", "run_date", "city"],
    )


def test_missing_api_key_fails_before_any_write(spark, tmp_path):
    with pytest.raises(ValueError, match="key is missing"):
        ResponseIngestor(create_echo_service(key=None), str(tmp_path)).forecasts(
            create_listings_df(spark, "Alder"), 5
        )
    assert not any(tmp_path.iterdir())


def test_api_key_is_sent_but_never_stored(spark, out):
    responses_df = ResponseIngestor(create_echo_service(), out).forecasts(
        create_listings_df(spark, "A & B", "A & B", "Down", None), 5
    )
    url = "/data/2.5/forecast?q={}&cnt=5&units=metric&appid=[redacted]".format
    assert_rows_equal(
        responses_df.select("city", "listings", "status", "body", "error"),
        [
            ("A & B", 2, 200, url("A+%26+B"), None),
            ("Down", 1, None, None, f"OSError: no route for {url('Down')}"),
        ],
    )
    assert "0123456789" not in f"{collect_rows(responses_df)} {create_echo_service()}"


def test_rate_limit_applies_across_all_senders(spark, out):
    ingestor = ResponseIngestor(
        create_echo_service(requests_per_second=20, senders=4), out
    )
    times = [
        row["fetched_at"]
        for row in collect_rows(
            ingestor.forecasts(create_listings_df(spark, *map(str, range(60))), 5)
        )
    ]
    assert len(times) == 60
    assert (
        max(
            sum(start <= time < start + dt.timedelta(seconds=0.9) for time in times)
            for start in times
        )
        <= 20
    )


def test_restart_sends_only_pending_requests(spark, out, monkeypatch):
    requests_df = spark.range(30).selectExpr("id", "concat('/page/', id) AS url")
    table = AppendTable(
        spark,
        out,
        schemas.concat(schemas.columns(id=schemas.LONG), schemas.HTTP_RESPONSE),
    )
    original_append = table.append

    def fail_after_first_batch(df):
        original_append(df)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(table, "append", fail_after_first_batch)
        land_responses(
            requests_df, create_echo_service(), table, ["id"], commit_seconds=0.01
        )
    first_batch = collect_rows(table.read())
    responses = collect_rows(
        land_responses(
            requests_df, create_echo_service(), table, ["id"], commit_seconds=0.01
        )
    )
    assert 0 < len(first_batch) < 30 and all(row in responses for row in first_batch)
    assert sorted(row["id"] for row in responses) == list(range(30))
    assert_rows_equal(
        land_responses(requests_df, create_echo_service(), table, ["id"]), responses
    )


def test_response_ids_are_unique_and_increase_across_ingestions(spark, out):
    ingestor = ResponseIngestor(create_echo_service(), out)
    ingestor.forecasts(create_listings_df(spark, "A", "B", "Down"), 5)
    ids = {
        row["city"]: row["response_id"]
        for row in collect_rows(
            ingestor.forecasts(create_listings_df(spark, "Down", "C"), 5)
        )
    }
    assert sorted(ids.values()) == [0, 1, 2, 3] and ids["C"] == 3


def test_recordings_are_read_once_across_batches(spark, out):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    response_expr = "struct(200 AS status, string(id) AS body, '' AS error) AS recorded"
    recordings_df = (
        spark.range(30)
        .mapInArrow(count_rows, "id bigint")
        .selectExpr("id", response_expr)
    )
    table = AppendTable(
        spark,
        out,
        schemas.concat(schemas.columns(id=schemas.LONG), schemas.HTTP_RESPONSE),
    )
    requests_df = spark.range(30).selectExpr("id", "'/page' AS url")
    responses_df = land_responses(
        requests_df,
        create_replay_service(spark, 1000),
        table,
        ["id"],
        recordings_df,
        commit_seconds=0.01,
    )
    assert_rows_equal(
        responses_df.select("id", "body"), [(n, str(n)) for n in range(30)]
    )
    assert (len(table.batches()), rows_read.value) == (3, 30)


def test_crawl_requests_only_data_selected_by_variant(spark, awkward, out):
    recorded = LandedResponses.from_lake(spark, awkward.path)
    job = DailyLoad(spark, FIRST_COUNTRY, out)
    ingestor = ResponseIngestor(create_replay_service(spark), out)
    crawl_and_load(job, recorded.index_pages, ingestor, ingestor, recorded)

    first_countries = [
        (page["run_id"], (parse_country_names(page) or [None])[0])
        for page in awkward["index_pages"]
    ]
    expected_pages = [
        (run_id, slug(name)) for run_id, name in first_countries if name is not None
    ]
    expected_cities = {
        (city["run_id"], city["city"], 5)
        for _, _, listings in scrape(awkward, 1, strict=True)
        for city in listings
    }
    assert_rows_equal(
        read_table(spark, out, "city_pages").select("run_id", "slug"), expected_pages
    )
    assert_rows_equal(
        read_table(spark, out, "forecast_responses").select("run_id", "city", "cnt"),
        expected_cities,
    )


def test_replay_shuffles_response_bodies_once(spark, awkward, written):
    fetch_and_land(spark, awkward.path)
    # ``valueWithExtremumOrdering`` is the value column of the ``max_by`` aggregation buffer.
    body_columns = {"body", "recorded", "valueWithExtremumOrdering"}
    assert (
        sum(
            bool(body_columns & columns)
            for df in written
            for columns in get_columns_per_exchange(df)
        )
        == 1
    )
