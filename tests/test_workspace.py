"""Tests that temporary files use the configured shared directory and never fall back to local disk on a cluster."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from forecast_lake import cli, workspace
from forecast_lake.plans.daily import daily_load_thirty_countries
from forecast_lake.session import settings
from forecast_lake.streaming.monitors import RequestHealthMonitor
from forecast_lake.workspace import (
    materialize,
    new_temp_path,
    scratch_tables,
    get_shared_folder,
    tidily,
)
from tests.support.lakes import write_rows


def create_stub_session(master, **conf):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_temp_paths_are_unique_and_use_configured_checkpoint_dir():
    cluster_session = create_stub_session(
        "yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    first_path = new_temp_path(cluster_session, "test")
    second_path = new_temp_path(cluster_session, "test")
    assert first_path != second_path and first_path.startswith(
        "hdfs:///shared/forecast-lake/test-"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(create_stub_session(master))


def test_local_session_reuses_temp_folder():
    local_session = create_stub_session("local[2]")
    assert get_shared_folder(local_session) == get_shared_folder(local_session)


def test_materialize_writes_to_shared_folder(spark):
    df = materialize(spark.range(5), "test")
    assert df.count() == 5
    assert all(
        get_shared_folder(spark).removeprefix("file:") in file
        for file in df.inputFiles()
    )


def test_scratch_tables_are_removed_on_error(spark):
    source_df = materialize(spark.range(5), "test")
    with pytest.raises(RuntimeError, match="stopped"), scratch_tables(
        spark
    ) as materialize_scratch:
        files = [
            Path(urlparse(file).path)
            for file in materialize_scratch(source_df, "test").inputFiles()
        ]
        assert all(map(Path.exists, files))
        raise RuntimeError("stopped")
    assert files and not any(map(Path.exists, files)) and source_df.count() == 5


def is_stored(table) -> bool:
    return all(Path(urlparse(file).path).exists() for file in table.inputFiles())


def test_cleanup_removes_only_tables_from_own_scope_and_thread(spark):
    before_df = materialize(spark.range(1), "test")
    with tidily(spark), ThreadPoolExecutor(1) as thread_pool:
        outer_df = materialize(spark.range(2), "test")
        with tidily(spark):
            inner_df = materialize(spark.range(3), "test")
            other_thread_df = thread_pool.submit(
                materialize, spark.range(4), "test"
            ).result()
        assert is_stored(outer_df) and not is_stored(inner_df)
    after_df = materialize(spark.range(5), "test")
    assert not is_stored(outer_df) and [
        table.count() for table in (before_df, other_thread_df, after_df)
    ] == [1, 4, 5]


@pytest.mark.parametrize("work", ["step", "micro-batch", "command"])
def test_recurring_jobs_clean_up_temp_tables(
    spark, awkward, tmp_path, out, monkeypatch, work
):
    class MaterializingMonitor(RequestHealthMonitor):
        def apply(self, batch_df, batch_id):
            super().apply(materialize(batch_df, "test"), batch_id)

    temp_tables = []
    original_write = workspace._write_and_read
    monkeypatch.setattr(
        workspace,
        "_write_and_read",
        lambda *args: temp_tables.append(original_write(*args)) or temp_tables[-1],
    )
    if work == "step":
        assert daily_load_thirty_countries(spark, awkward.path, out).count() > 0
    elif work == "command":
        cli.main(
            ["run", "extract_city_forecasts", "--lake", awkward.path, "--out", out]
        )
    else:
        responses = awkward["forecast_responses"]
        write_rows(
            tmp_path / "forecast_responses.parquet/all.parquet",
            "forecast_responses",
            responses,
        )
        MaterializingMonitor(spark, out).catch_up(str(tmp_path))
    assert temp_tables and not any(map(is_stored, temp_tables))


def test_config_is_restored_after_last_overlapping_override_exits(spark):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    with ExitStack() as first_override:
        first_override.enter_context(settings(spark, key, "3"))
        with settings(spark, key, "4"):
            first_override.close()
            assert spark.conf.get(key) == "4"
    assert spark.conf.get(key, None) is None
