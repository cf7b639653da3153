"""Test streaming reads of a landed table that use commit numbers as offsets."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from forecast_lake.definitions import get_sql_definitions
from forecast_lake.sinks.commits import CommitLog
from forecast_lake.sources.commit_stream import CommitReader
from forecast_lake.sources.lake import StorageOptions, LandedTable, read_table
from forecast_lake.streaming.appends import ResponseAppender
from forecast_lake.streaming.monitors import RequestHealthMonitor
from tests.support import naive_payloads as naive
from tests.support.compare import assert_rows_equal
from tests.support.plans import plan_of


def test_reader_advances_offset_without_rereading_earlier_commits(tmp_path):
    (folder := tmp_path / "100% é").mkdir()
    for version in (1000, 1001, 1002):
        (folder / f"version={version}").touch()
    reader = CommitReader({"table": f"file:{folder}/version="}, max_commits=2)
    for start, end in ((1000, 1002), (1002, 1003), (1003, 1003)):
        rows, offset = reader.read({"table": start})
        assert (list(rows), offset) == (
            [("table", start, end)] * (end > start),
            {"table": end},
        )


def test_trigger_reads_only_new_commits_and_checkpoints_one_offset(
    spark, awkward, tmp_path, out, monkeypatch, storage
):
    responses_df = read_table(spark, awkward.path, "forecast_responses")
    job = RequestHealthMonitor(spark, out)
    table = LandedTable.of(spark, str(tmp_path), "forecast_responses")
    for bucket in range(1, 12):
        table.append(responses_df.filter(f"response_id % 12 = {bucket}"))
    job.catch_up(str(tmp_path))
    table.append(responses_df.filter("response_id % 12 IN (0, 1)"))

    read_calls, original_read = [], CommitLog._read
    monkeypatch.setattr(
        CommitLog,
        "_read",
        lambda log, n: read_calls.append((log.prefix, n)) or original_read(log, n),
    )
    job.catch_up(str(tmp_path))
    assert [
        version for prefix, version in read_calls if prefix == table.log.prefix
    ] == [11]
    offsets = Path(out, "checkpoint", "offsets", "1").read_text().splitlines()[-1]
    assert (
        json.loads(offsets) == {"forecast_responses": 12}
        and not Path(out, "checkpoint", "sources").exists()
    )
    assert_rows_equal(
        job.result(), awkward.sql(get_sql_definitions()["stream_request_health"])
    )


def test_running_stream_processes_new_commits(spark, awkward, tmp_path, out):
    responses_df = read_table(spark, awkward.path, "forecast_responses")
    job = RequestHealthMonitor(spark, out)
    table = LandedTable.of(spark, str(tmp_path), "forecast_responses")
    query = job.start(str(tmp_path), "100 milliseconds")
    try:
        for bucket in range(2):
            table.append(responses_df.filter(f"response_id % 2 = {bucket}"))
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        job.result(), awkward.sql(get_sql_definitions()["stream_request_health"])
    )


def test_appends_from_parsed_commits_recover_from_crash_after_each_commit(
    spark, awkward, tmp_path, out, monkeypatch, written
):
    responses_df = read_table(spark, awkward.path, "forecast_responses")
    original_put = CommitLog.put
    table = LandedTable.of(
        spark,
        str(tmp_path),
        "forecast_responses",
        arrangement=StorageOptions(parsed=True),
    )
    for overlapping_filter in ("response_id % 3 > 0", "response_id % 3 < 2"):
        table.append(responses_df.filter(overlapping_filter))
    job = ResponseAppender(
        spark, out, read_table(spark, awkward.path, "continent_by_code")
    )

    def commit_then_fail(*args):
        original_put(*args)
        raise RuntimeError("power cut")

    written.clear()
    monkeypatch.setattr(CommitLog, "put", commit_then_fail)
    for _ in range(6):
        with pytest.raises(StreamingQueryException, match="power cut"):
            job.catch_up(str(tmp_path), per_batch=1)
    job.catch_up(str(tmp_path), per_batch=1)
    rows = [
        row
        for response in naive.deduplicate_responses(awkward)
        for row in naive.validate_response(response, "narrow")[1]
    ]
    assert_rows_equal(job.result(), naive.left_join_continents(awkward, rows))
    assert not any(
        "from_json" in plan_of(df) or "InMemoryRelation" in plan_of(df)
        for df in written
    )
