"""Tests for file-based task chaining, history appends and retries against naive reference implementations."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from forecast_lake.definitions import get_sql_definitions
from forecast_lake.plans import tasks
from forecast_lake.plans.crawl import ResponseIngestor
from forecast_lake.plans.history import ForecastHistory
from forecast_lake.plans.recovery import SimulatedCrash
from forecast_lake.plans.retries import resend_failed_requests
from forecast_lake.sinks.tables import read_csv
from forecast_lake.sources.lake import read_table
from tests.support import naive_payloads as naive
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.lakes import Lake
from tests.support.naive_pages import scrape


def get_listings_with_city(lake):
    return [
        (index, [row for row in listings if row["city"]])
        for index, _, listings in scrape(lake)
    ]


def test_chained_tasks_match_daily_load(spark, lake, out):
    rows_by_run = {
        index["run_id"]: naive.narrow_rows_for_listings(lake, listings)
        for index, listings in get_listings_with_city(lake)
    }
    rejected_run_ids = {
        run_id
        for run_id, rows in rows_by_run.items()
        if any(len(row["city"]) > 255 for row in rows)
    }
    expected = [
        row
        for run_id, rows in rows_by_run.items()
        if run_id not in rejected_run_ids
        for row in rows
    ]
    assert_rows_equal(tasks.chain_tasks_by_files(spark, lake.path, out), expected)
    quarantine_df = (
        spark.read.parquet(f"{out}/load/quarantine")
        .select("file_id", "problem")
        .distinct()
    )
    assert_rows_equal(
        quarantine_df, [(run_id, "long_city") for run_id in rejected_run_ids]
    )


def test_extend_history_appends_new_runs_and_updates_summary(
    spark, lake, tmp_path, out
):
    existing_rows = lake["forecast_history"]
    existing_run_ids = {row["run_id"] for row in existing_rows}
    max_row_id = max(row["row_id"] for row in existing_rows)
    expected = [
        row
        | {"date": dt.date.fromisoformat(row["date"]), "run_date": index["run_date"]}
        for index, listings in get_listings_with_city(lake)
        if index["run_id"] not in existing_run_ids
        for row in naive.wide_rows_for_listings(lake, listings)
    ]
    start_time = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    history_df = tasks.extend_history(spark, lake.path, out)
    assert_rows_equal(history_df.filter(f"row_id <= {max_row_id}"), existing_rows)
    appended_df = history_df.filter(f"row_id > {max_row_id}")
    assert_rows_equal(appended_df.drop("row_id", "loaded_at"), expected)

    id_timestamp_pairs = sorted(
        (row["row_id"], row["loaded_at"])
        for row in collect_rows(appended_df.select("row_id", "loaded_at"))
    )
    timestamps = [
        start_time,
        *(loaded_at for _, loaded_at in id_timestamp_pairs),
        start_time + dt.timedelta(minutes=30),
    ]
    assert len(dict(id_timestamp_pairs)) == len(expected) and timestamps == sorted(
        timestamps
    )
    reference_lake = Lake.write(
        tmp_path / "copy", forecast_history=collect_rows(history_df)
    )
    for summary_df in (
        ForecastHistory(spark, out).summary.read(),
        spark.read.parquet(f"{out}/summary").drop("version"),
    ):
        assert_rows_equal(
            summary_df, reference_lake.sql(get_sql_definitions()["city_daily_summary"])
        )
    assert tasks.extend_history(spark, lake.path, out).count() == len(
        existing_rows
    ) + len(expected)


def get_failure_reason(response):
    if response is None:
        return "never"
    status = response["status"]
    return (
        "transport"
        if status is None
        else "throttled" if status == 429 else "server" if status >= 500 else None
    )


def test_retries_match_recorded_responses_after_crash(spark, lake, out, monkeypatch):
    responses_by_request = defaultdict(list)
    for response in sorted(
        naive.deduplicate_responses(lake), key=lambda response: response["response_id"]
    ):
        responses_by_request[response["run_id"], response["city"]].append(response)
    first_attempts = [attempts[0] for attempts in responses_by_request.values()]
    run_ids = {run_id for run_id, _ in responses_by_request}
    listing_counts = Counter(
        (row["run_id"], row["city"])
        for row in lake["city_listings"]
        if row["city"] is not None
    )
    expected_report, expected_forecasts = [], []
    for request_key, listing_count in listing_counts.items():
        attempts = responses_by_request[request_key] or [None, {"status": 404}]
        retries, last_attempt = 0, attempts[0]
        while (
            request_key[0] in run_ids
            and get_failure_reason(last_attempt)
            and retries < 3
        ):
            retries += 1
            last_attempt = attempts[min(retries, len(attempts) - 1)]
        if retries:
            rows = naive.validate_response(last_attempt, "narrow")[1] * listing_count
            state = (
                "pending"
                if get_failure_reason(last_attempt)
                else "recovered" if rows else "refused"
            )
            expected_report.append(
                (
                    *request_key,
                    get_failure_reason(attempts[0]),
                    retries,
                    last_attempt["status"],
                    len(rows),
                    state,
                )
            )
            expected_forecasts += rows

    original_resend = ResponseIngestor.forecasts_again

    def resend_then_crash(*args):
        original_resend(*args)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(ResponseIngestor, "forecasts_again", resend_then_crash)
        resend_failed_requests(spark, lake.path, out)
    assert_rows_equal(resend_failed_requests(spark, lake.path, out), expected_report)
    assert_rows_equal(
        read_csv(spark, f"{out}/forecasts"),
        naive.nullify_empty_strings(expected_forecasts),
    )

    landed_df = read_table(spark, f"{out}/landed", "forecast_responses")
    assert_rows_equal(
        landed_df.filter(
            f"response_id <= {max(attempt['response_id'] for attempt in first_attempts)}"
        ),
        first_attempts,
    )
    assert landed_df.select("response_id").distinct().count() == len(
        first_attempts
    ) + sum(row[3] for row in expected_report)


def test_incremental_load_only_reads_affected_commits_and_rewrites_affected_dates(
    spark, tmp_path, out, written
):
    def append_forecast(row_id, day, temperature):
        row = {
            "row_id": row_id,
            "run_id": row_id,
            "run_date": day,
            "date": day,
            "city": "Alder",
            "hour": "12:00:00",
        }
        lake = Lake.write(
            tmp_path / str(row_id),
            forecast_history=[row | {"temperature": temperature}],
        )
        history.append(read_table(spark, lake.path, "forecast_history"), str(row_id))

    history = ForecastHistory(spark, out)
    january = dt.date(2024, 1, 15)
    february = dt.date(2024, 2, 15)
    append_forecast(7, january, 1.0)
    append_forecast(3, february, 2.0)
    history.refresh_summary()
    append_forecast(8, january, 3.0)
    for _ in range(2):
        history.refresh_summary()
    assert {file.split("/")[-2] for file in written[-1].inputFiles()} == {
        "batch=7",
        "batch=8",
    }
    assert [history.summary.slice(day).version() for day in (january, february)] == [
        1,
        0,
    ]
    assert_rows_equal(
        history.summary.read().select("date", "max_temperature"),
        [(january, 3.0), (february, 2.0)],
    )
    assert_rows_equal(history.runs(), [(3,), (7,), (8,)])
    assert history.next_row_id() == 9
