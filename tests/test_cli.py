"""Test the CLI commands using the shared test SparkSession."""

import json

import pytest

from forecast_lake import cli
from forecast_lake.definitions import get_sql_definitions
from forecast_lake.jobs import JOBS
from forecast_lake.plans.crawl import ResponseIngestor
from forecast_lake.session import PREFERRED_SETTINGS, get_session
from forecast_lake.sources.lake import read_table
from forecast_lake.sources.services import Service
from forecast_lake.streaming.monitors import RequestHealthMonitor
from tests.support import naive_files, naive_payloads
from tests.support.awkward import DAYS, build_city_html, build_index_html, build_payload
from tests.support.compare import assert_rows_equal, read_snapshot
from tests.support.lakes import write_rows


@pytest.fixture(autouse=True)
def restore_settings(spark):
    yield
    for key in PREFERRED_SETTINGS:
        spark.conf.unset(key)


def read_loaded_forecasts(spark, output_dir):
    return spark.read.parquet(f"{output_dir}/forecasts").drop("batch")


def test_list_describes_every_job(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_user_settings_override_preferred_settings(spark, configure):
    configure({"spark.sql.codegen.hugeMethodLimit": "9000"})
    settings = {key: get_session().conf.get(key) for key in PREFERRED_SETTINGS}
    assert settings == PREFERRED_SETTINGS | {
        "spark.sql.codegen.hugeMethodLimit": "9000"
    }


def test_run_saves_report(spark, awkward, out):
    with pytest.raises(SystemExit, match="keeps no tables"):
        cli.main(["run", "routing_audit", "--lake", awkward.path, "--out", out])
    cli.main(["run", "routing_audit", "--lake", awkward.path, "--save", out])
    assert_rows_equal(
        read_snapshot(spark, out), awkward.sql(get_sql_definitions()["routing_audit"])
    )


def test_daily_load_is_idempotent(spark, awkward, out):
    for _ in range(2):
        cli.main(
            [
                "daily",
                "--variant",
                "continent",
                "--day",
                str(DAYS[1]),
                "--lake",
                awkward.path,
                "--out",
                out,
            ]
        )
    expected = [
        row
        for row in naive_payloads.expected_daily_continent(awkward)
        if row["run_date"] == DAYS[1]
    ]
    assert_rows_equal(read_loaded_forecasts(spark, out), expected)


def test_load_reads_files_from_directory(spark, awkward, tmp_path, out):
    for file in naive_files.get_staged_files(awkward, "load9"):
        (tmp_path / f"{file['file_id']}.csv").write_bytes(file["content"].encode())
    cli.main(["load", "load9", f"{tmp_path}/*.csv", "--out", out])
    assert_rows_equal(
        read_loaded_forecasts(spark, out), naive_files.load(awkward, "load9")
    )


def test_stream_processes_available_data_and_stops(spark, awkward, tmp_path, out):
    write_rows(
        tmp_path / "forecast_responses.parquet/all.parquet",
        "forecast_responses",
        awkward["forecast_responses"],
    )
    cli.main(["stream", "request-health", "--lake", str(tmp_path), "--out", out])
    assert_rows_equal(
        RequestHealthMonitor(spark, out).result(),
        awkward.sql(get_sql_definitions()["stream_request_health"]),
    )


def test_crawl_requires_api_key_and_populates_lake_and_table(
    spark, tmp_path, out, monkeypatch
):
    pages = {
        "/countries": build_index_html(["Norland", "Nowhere"]),
        "/cities/norland": build_city_html(["Alder", "Alder"]),
        "/data/2.5/forecast": json.dumps(build_payload(3)),
    }
    monkeypatch.setattr(
        cli,
        "HttpTransport",
        lambda base_url: lambda url, request: (200, pages[url.split("?")[0]]),
    )
    lookup = tmp_path / "lookup.csv"
    lookup.write_text("country,cca2,Continent\nNorland,NO,Europe\n")
    command = f"""crawl --lake {tmp_path}/lake --out {out} --by-code {lookup} --by-name {lookup}
        --pages-url https://pages.example --forecast-url https://forecast.example --page-rate 99 --forecast-rate 99"""

    monkeypatch.delenv(cli.KEY_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match=cli.KEY_VARIABLE):
        cli.main(command.split())
    # Dummy API key.
    monkeypatch.setenv(cli.KEY_VARIABLE, "not-a-real-key")
    cli.main(command.split())
    assert_rows_equal(
        read_loaded_forecasts(spark, out).select("city", "continent"),
        [("Alder", "Europe")] * 6,
    )
    assert_rows_equal(
        JOBS["run_failure_report"](spark, f"{tmp_path}/lake").select("slug").dropna(),
        [("nowhere",)],
    )


def test_retry_resends_failed_crawl_requests(spark, tmp_path, out, monkeypatch):
    cities_df = spark.createDataFrame(
        [(1, DAYS[0], "Alder")] * 2, ["run_id", "run_date", "city"]
    )
    # Dummy API key.
    monkeypatch.setenv(cli.KEY_VARIABLE, "not-a-real-key")
    throttled_service = Service(
        lambda url, request: (429, None), 99, key="not-a-real-key"
    )
    ResponseIngestor(throttled_service, str(tmp_path)).forecasts(cities_df, 5)

    body = json.dumps(build_payload(3))
    monkeypatch.setattr(
        cli,
        "HttpTransport",
        lambda _: lambda url, request: (200 if "cnt=5&" in url else 400, body),
    )
    cli.main(
        f"retry --lake {tmp_path} --out {out} --forecast-url https://forecast.example --forecast-rate 99".split()
    )
    responses_df = read_table(spark, str(tmp_path), "forecast_responses")
    assert_rows_equal(
        responses_df.select("response_id", "status"), [(0, 429), (1, 200)]
    )
    assert spark.read.csv(f"{out}/forecasts", header=True).count() == 6


def test_task_requires_upstream_output(spark, awkward, tmp_path, out):
    with pytest.raises(SystemExit, match="needs --lake and --source"):
        cli.main(["task", "extract", "--out", out])
    command = [
        "task",
        "extract",
        "--lake",
        awkward.path,
        "--source",
        f"{tmp_path}/scrape",
        "--out",
        out,
    ]
    with pytest.raises(FileNotFoundError, match="no CSV files"):
        cli.main(command)
    cli.main(["task", "scrape", "--lake", awkward.path, "--out", f"{tmp_path}/scrape"])
    cli.main(command)
    assert not spark.read.csv(f"{out}/forecasts", header=True).isEmpty()


def test_branch_runs_independently_and_merge_requires_all_branches(
    spark, awkward, tmp_path, out
):
    def run_task(args):
        cli.main(f"task {args} --lake {awkward.path}".split())

    run_task(f"scrape-routed --out {tmp_path}/list")
    run_task(
        f"extract-routed --continent Europe --source {tmp_path}/list --out {tmp_path}/branches"
    )
    with pytest.raises(RuntimeError, match="not finished: Asia, Africa"):
        run_task(f"merge --source {tmp_path}/branches --out {tmp_path}/merged")
    with pytest.raises(SystemExit, match="no branches"):
        run_task(
            f"merge --continent Europe --source {tmp_path}/branches --out {tmp_path}/merged"
        )
    run_task(f"extract-routed --source {tmp_path}/list --out {tmp_path}/branches")
    run_task(f"merge --source {tmp_path}/branches --out {tmp_path}/merged")
    run_task(f"load-wide --source {tmp_path}/merged --out {out}")
    assert_rows_equal(
        read_loaded_forecasts(spark, out),
        [row for row in naive_payloads.expected_daily_wide(awkward) if row["city"]],
    )
