"""Tests that streaming jobs produce the same final tables as batch processing of the full input."""

import datetime as dt
from collections import defaultdict

from forecast_lake.definitions import get_sql_definitions
from forecast_lake.streaming import appends, barrier, forecasts, monitors
from tests.support import naive_files, naive_pages, naive_payloads
from tests.support.compare import assert_rows_equal
from tests.support.lakes import write_rows


def test_each_response_is_appended_or_quarantined_once(spark, lake, out):
    responses = naive_payloads.deduplicate_responses(lake)
    validated = [
        (response, *naive_payloads.validate_response(response, "narrow"))
        for response in responses
    ]
    expected = naive_payloads.left_join_continents(
        lake, [row for _, _, rows in validated for row in rows]
    )
    assert_rows_equal(
        appends.stream_incremental_append(spark, lake.path, out), expected
    )
    quarantined = [
        response | {"verdict": verdict}
        for response, verdict, _ in validated
        if verdict != "ok"
    ]
    assert_rows_equal(
        spark.read.parquet(f"{out}/quarantine").drop("batch"), quarantined
    )


def test_each_staged_file_is_loaded_once(spark, lake):
    assert_rows_equal(
        appends.stream_staged_load(spark, lake.path), naive_files.load(lake, "load28")
    )


def test_each_complete_run_is_released_once(spark, lake, out):
    runs = defaultdict(lambda: defaultdict(list))
    for file in naive_files.get_staged_files(lake, "branch28"):
        runs[file["run_id"]][file["file_name"]].append(file)
    expected = []
    for run_id, branches in runs.items():
        arrival_times = sorted(
            min(file["landed_at"] for file in files) for files in branches.values()
        )
        record_count = sum(
            len(naive_files.records(files[-1]["content"])[1:])
            for files in branches.values()
        )
        is_complete = len(branches) >= 6
        delivery_count = sum(map(len, branches.values()))
        expected.append(
            (
                run_id,
                len(branches),
                delivery_count,
                is_complete,
                arrival_times[5] if is_complete else None,
                record_count,
            )
        )
    assert_rows_equal(barrier.stream_branch_barrier(spark, lake.path, out), expected)
    released_df = barrier.BranchBarrier(spark, out).released.read()
    assert_rows_equal(
        released_df.select("run_id"), [row[:1] for row in expected if row[3]]
    )


def test_listings_match_first_successful_response_within_one_hour(spark, lake):
    responses_by_key = defaultdict(list)
    for response in lake["forecast_responses"]:
        if response["status"] is not None and response["status"] < 400:
            responses_by_key[response["run_id"], response["city"]].append(
                (response["fetched_at"], response["response_id"])
            )
    expected = []
    for page in lake["city_pages"]:
        start, end = page["fetched_at"], page["fetched_at"] + dt.timedelta(hours=1)
        for pos, (city, _) in enumerate(naive_pages.parse_city_page(page)[0]):
            matches = [
                candidate
                for candidate in responses_by_key[page["run_id"], city]
                if start <= candidate[0] <= end
            ]
            answered_at, response_id = min(matches, default=(None, None))
            expected.append(
                (page["page_id"], pos, page["run_id"], city, response_id, answered_at)
            )
    assert_rows_equal(monitors.stream_listing_answers(spark, lake.path), expected)


def test_running_stream_processes_new_files_on_arrival(spark, awkward, tmp_path, out):
    landing_dir = tmp_path / "forecast_history.parquet"
    history = awkward["forecast_history"]
    landing_dir.mkdir()
    job = forecasts.CurrentForecast(spark, out)
    query = job.start(str(tmp_path), interval="100 milliseconds", per_batch=1)
    try:
        for part in range(3):
            write_rows(tmp_path / "upload", "forecast_history", history[part::3])
            (tmp_path / "upload").rename(landing_dir / f"{part}.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.forecasts.has_version(2)
    assert_rows_equal(
        job.result(), awkward.sql(get_sql_definitions()["stream_current_forecast"])
    )
