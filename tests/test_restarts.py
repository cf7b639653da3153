"""Tests for crash recovery, retries and late-arriving data at critical points in the pipeline."""

import datetime as dt
import itertools
import os
import shutil
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from forecast_lake.definitions import get_sql_definitions
from forecast_lake.plans import daily
from forecast_lake.plans.deliveries import DeliveryLoader
from forecast_lake.plans.load import CONTINENT_FILES
from forecast_lake.plans.recovery import SimulatedCrash
from forecast_lake.sinks.commits import CommitLog
from forecast_lake.sinks.folders import Folder
from forecast_lake.sinks.tables import AppendTable, SchemaMismatchError
from forecast_lake.sources.lake import read_table
from forecast_lake.streaming.appends import ResponseAppender
from forecast_lake.streaming.barrier import BranchBarrier
from forecast_lake.streaming.forecasts import CurrentForecast, RevisionAlerts
from forecast_lake.streaming.monitors import (
    ListingResponseMatcher,
    RequestHealthMonitor,
)
from forecast_lake.streaming.parts import DayPartitioner
from tests.support import naive_payloads as naive
from tests.support.awkward import DAYS, build_city_html
from tests.support.compare import assert_rows_equal
from tests.support.lakes import Lake, write_rows


def test_daily_load_resumes_after_each_crash_without_repeating_steps(
    spark, awkward, out
):
    variant = daily.WITH_CONTINENT
    completed_steps = []
    target = variant.open_table(spark, out, variant.schema)
    lookups = daily.Lookups.from_lake(spark, awkward.path, variant)
    source = daily.LandedResponses.from_lake(spark, awkward.path)

    def run_load(on_step):
        daily.DailyLoad(spark, variant, out, lookups, "batch", on_step).run(source)

    def record_and_crash(step):
        completed_steps.append(step)
        raise SimulatedCrash

    while "write" not in completed_steps:
        with pytest.raises(SimulatedCrash):
            run_load(record_and_crash)
        assert target.read().isEmpty()
    run_load(completed_steps.append)
    run_load(record_and_crash)
    assert completed_steps == [
        "pages",
        "cities",
        "forecasts",
        "rejects",
        "stage",
        "write",
        "write",
    ]
    assert_rows_equal(target.read(), naive.expected_daily_continent(awkward))


def test_failed_runs_are_recorded_and_abort_load_with_fail_fast(spark, awkward, out):
    job = daily.DailyLoad(spark, daily.FIRST_COUNTRY, out)
    source = daily.LandedResponses.from_lake(spark, awkward.path)
    with pytest.raises(daily.RunFailedError):
        job.run(source, fail_fast=True)
    assert job.target.read().isEmpty()
    failures = {2: "page_broken", 3: "long_city", 9: "index_broken", 12: "index_broken"}
    failures |= {15: "index_status", 16: "index_status"}
    assert_rows_equal(
        job.run(source).filter("scope = 'run'").select("run_id", "reason"),
        failures.items(),
    )


def test_day_without_runs_adds_no_rows_and_can_be_backfilled(
    spark, awkward, tmp_path, out
):
    empty_load = daily.load_lake(
        spark, Lake.write(tmp_path / "empty").path, daily.ALL_COLUMNS, out, DAYS[0]
    )
    assert empty_load.table.isEmpty() and not any(Path(out).rglob("*.csv"))
    backfill = daily.load_lake(spark, awkward.path, daily.ALL_COLUMNS, out, DAYS[0])
    assert_rows_equal(
        backfill.table,
        [
            row
            for row in naive.expected_daily_wide(awkward)
            if row["run_date"] == DAYS[0]
        ],
    )


def test_missing_lookup_table_fails_before_writing_output(
    spark, awkward, tmp_path, out
):
    for table in (
        "index_pages",
        "city_pages",
        "forecast_responses",
        "continent_by_code",
    ):
        write_rows(tmp_path / f"{table}.parquet", table, awkward[table])
    with pytest.raises(AnalysisException, match="continent_by_name"):
        daily.daily_load_wide(spark, str(tmp_path), out)
    assert not Path(out).exists()


def test_delivery_is_recorded_only_after_rows_are_committed(spark, out, monkeypatch):
    def make_files_df(*deliveries):
        rows = [
            (file_id, 1, f"header\nAlder,2024-03-01,,{temperature},,,,,\n")
            for file_id, temperature in deliveries
        ]
        return spark.createDataFrame(rows, ["file_id", "run_id", "content"])

    def crash(*_):
        raise SimulatedCrash

    loader = DeliveryLoader(spark, out, CONTINENT_FILES)
    loader.offer(make_files_df((1, "warm")))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(loader.target, "append", crash)
        loader.offer(make_files_df((3, 30)))
    assert_rows_equal(loader.ledger(), [(1, 1, "rolled_back", 0)])
    loader.offer(make_files_df((3, 30)))
    loader.offer(make_files_df((2, 20), (3, 30), (4, 40)))
    actions = [(1, "rolled_back"), (2, "skipped"), (3, "committed"), (4, "skipped")]
    assert_rows_equal(loader.ledger().select("file_id", "action"), actions)
    assert_rows_equal(loader.target.read().select("temperature"), [(30.0,)])


def run_failing_after_every_commit(job, lake, landing_dir, monkeypatch):
    """Process two overlapping response files, crashing and restarting after each commit. Return the crash count."""
    original_put, crash_count = CommitLog.put, 0

    def commit_then_crash(*args):
        original_put(*args)
        raise RuntimeError("power cut")

    monkeypatch.setattr(CommitLog, "put", commit_then_crash)
    responses = lake["forecast_responses"]
    for part, rows in enumerate((responses[200:], responses[:300])):
        write_rows(
            landing_dir / "forecast_responses.parquet" / f"{part}.parquet",
            "forecast_responses",
            rows,
        )
        for _ in range(10):
            try:
                job.catch_up(str(landing_dir))
                break
            except StreamingQueryException as exc:
                assert "power cut" in str(exc)
                crash_count += 1
    return crash_count


def test_hourly_counts_recover_from_crash_after_each_commit(
    spark, awkward, tmp_path, out, monkeypatch
):
    job = RequestHealthMonitor(spark, out)
    assert run_failing_after_every_commit(job, awkward, tmp_path, monkeypatch) == 4
    assert_rows_equal(
        job.result(), awkward.sql(get_sql_definitions()["stream_request_health"])
    )


def test_appends_recover_from_crash_after_each_commit(
    spark, awkward, tmp_path, out, monkeypatch
):
    job = ResponseAppender(
        spark, out, read_table(spark, awkward.path, "continent_by_code")
    )
    assert run_failing_after_every_commit(job, awkward, tmp_path, monkeypatch) == 6
    rows = itertools.chain(
        *(
            naive.validate_response(response, "narrow")[1]
            for response in naive.deduplicate_responses(awkward)
        )
    )
    assert_rows_equal(job.result(), naive.left_join_continents(awkward, rows))


def test_late_forecast_revision_retracts_alert(spark, tmp_path, out):
    job = RevisionAlerts(spark, out)

    def ingest_and_get_alerts(day, temperature):
        forecast_key = {
            "city": "Alder",
            "date": dt.date(2024, 3, 9),
            "hour": "12:00:00",
        }
        revision = forecast_key | {
            "row_id": day,
            "run_date": dt.date(2024, 3, day),
            "temperature": temperature,
        }
        write_rows(
            tmp_path / "forecast_history.parquet" / f"{day}.parquet",
            "forecast_history",
            [revision],
        )
        job.catch_up(str(tmp_path))
        return [
            (row.previous_temperature, row.temperature)
            for row in job.result().collect()
        ]

    assert ingest_and_get_alerts(1, 5.1) == []
    assert ingest_and_get_alerts(3, 8.1) == [(5.1, 8.1)]
    assert ingest_and_get_alerts(2, 6.5) == []


def test_stream_reads_old_files_and_skips_uncommitted_files(
    spark, awkward, tmp_path, out
):
    def crash(_):
        raise SimulatedCrash

    responses_df = read_table(spark, awkward.path, "forecast_responses")
    landing_table = AppendTable(
        spark, f"{tmp_path}/forecast_responses.parquet", responses_df.schema
    )
    job = RequestHealthMonitor(spark, out)
    landing_table.append(responses_df.filter("status = 200"))
    job.catch_up(str(tmp_path))
    with pytest.raises(SimulatedCrash):
        landing_table.append(responses_df.filter("status = 404"), audit=crash)
    landing_table.append(responses_df.filter("status = 429"), "old")
    for file in tmp_path.glob("*/batch=old/*"):
        os.utime(file, (10**9, 10**9))
    job.catch_up(str(tmp_path))
    assert_rows_equal(
        job.result().selectExpr("sum(not_found)", "sum(throttled) > 0"), [(0, True)]
    )


def test_stream_rejects_existing_tables_with_missing_checkpoint(
    spark, awkward, tmp_path, out
):
    write_rows(
        tmp_path / "forecast_responses.parquet/all.parquet",
        "forecast_responses",
        awkward["forecast_responses"],
    )
    job = RequestHealthMonitor(spark, out)
    job.catch_up(str(tmp_path))
    shutil.copytree(
        out, tmp_path / "restored", ignore=shutil.ignore_patterns("checkpoint")
    )
    with pytest.raises(RuntimeError, match="lost its checkpoint"):
        RequestHealthMonitor(spark, str(tmp_path / "restored")).catch_up(str(tmp_path))


@pytest.mark.parametrize(
    "job_type",
    [
        RequestHealthMonitor,
        CurrentForecast,
        RevisionAlerts,
        ListingResponseMatcher,
        BranchBarrier,
    ],
)
def test_late_batch_lists_and_reads_only_affected_date_partitions(
    spark, tmp_path, out, monkeypatch, job_type
):
    def ingest_batch(batch_id, day):
        timestamp = dt.datetime.combine(day, dt.time(12))
        row = dict.fromkeys(
            ("row_id", "response_id", "page_id", "file_id", "run_id"), batch_id
        )
        row |= {
            "run_date": day,
            "date": day,
            "fetched_at": timestamp,
            "landed_at": timestamp,
            "hour": "12:00:00",
        }
        row |= {
            "city": "Alder",
            "temperature": 1.0,
            "status": 200,
            "body": build_city_html(["Alder"]),
            "layout": "branch28",
        }
        for table in (
            "forecast_history",
            "forecast_responses",
            "city_pages",
            "staged_files",
        ):
            write_rows(
                tmp_path / f"{table}.parquet" / f"{batch_id}.parquet", table, [row]
            )
        job.catch_up(str(tmp_path))

    job = job_type(spark, out)
    accessed_paths = []
    listed_paths = []
    ingest_batch(0, dt.date(2024, 1, 15))
    ingest_batch(1, dt.date(2024, 2, 15))
    locate, labels = Folder.locate, Folder.labels
    monkeypatch.setattr(
        Folder,
        "locate",
        lambda folder, name: accessed_paths.append(name) or locate(folder, name),
    )
    monkeypatch.setattr(
        Folder,
        "labels",
        lambda folder, *args: listed_paths.append(args[-1]) or labels(folder, *args),
    )
    ingest_batch(2, dt.date(2024, 1, 15))
    assert listed_paths and all("2024-01" in name for name in listed_paths)
    assert any("version=0" in name for name in accessed_paths)
    assert not any("version=1" in name or "2024-02" in name for name in accessed_paths)


def test_late_row_rewrites_only_affected_bucket(spark, tmp_path, out):
    base_row = {"run_date": DAYS[0], "date": DAYS[0], "hour": "12:00:00"}
    job = CurrentForecast(spark, out, DayPartitioner(buckets=8))
    for part, city_count in enumerate((200, 1)):
        rows = [
            base_row | {"row_id": part, "city": str(city)} for city in range(city_count)
        ]
        write_rows(
            tmp_path / "forecast_history.parquet" / f"{part}.parquet",
            "forecast_history",
            rows,
        )
        job.catch_up(str(tmp_path))
    assert (
        job.result().count() == 200
        and spark.read.parquet(f"{out}/forecasts/version=1").count() < 50
    )
    with pytest.raises(SchemaMismatchError):
        CurrentForecast(spark, out, DayPartitioner(buckets=4))
