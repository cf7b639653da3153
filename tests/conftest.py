from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from forecast_lake.sinks.folders import ATOMIC_RENAMES_SETTING, Folder
from tests.support.awkward import build_edge_case_tables
from tests.support.lakes import Lake


def pytest_addoption(parser):
    parser.addoption(
        "--lake",
        action="append",
        help="lake to run the jobs on: 'awkward' or a folder in TEST_DATA_DIR; repeatable",
    )


def pytest_generate_tests(metafunc):
    if "lake" in metafunc.fixturenames:
        names = metafunc.config.getoption("--lake", None) or ["awkward", "sf0.01"]
        metafunc.parametrize("lake", names, indirect=True, scope="session")


def open_test_lake(name: str) -> Lake:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Lake(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # The suite's thousands of tiny queries spend more time on compilation and plan descriptions than on execution.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.warehouse.dir", str(scratch_dir / "warehouse"))
        # This zone has a DST transition within the test data's date range; no result may depend on it.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(scratch_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Lake:
    """A small synthetic lake in which nearly every row is an edge case."""
    return Lake.write(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def sample() -> Lake:
    """A lake of realistic data."""
    return open_test_lake("sf0.01")


@pytest.fixture(scope="session")
def lake(request) -> Lake:
    """The lake under test, parametrized by the ``--lake`` option."""
    if request.param == "awkward":
        return request.getfixturevalue("awkward")
    return open_test_lake(request.param)


@pytest.fixture
def configure(spark):
    """Yield a function that sets Spark session configs, which are unset on teardown."""
    keys = []

    def set_all(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            keys.append(key)
            spark.conf.set(key, value)

    yield set_all
    for key in keys:
        spark.conf.unset(key)


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame written during the test."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def spy_init(writer: DataFrameWriter, df: DataFrame) -> None:
        written_dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", spy_init)
    return written_dfs


@pytest.fixture
def object_store(configure, monkeypatch) -> None:
    """Simulate an object store on local disk: disable atomic renames and fail on any ``Folder.rename`` call."""
    configure({ATOMIC_RENAMES_SETTING: "false"})
    monkeypatch.setattr(
        Folder, "rename", lambda folder, old, new: pytest.fail(f"{old} was renamed")
    )


@pytest.fixture(params=["file system", "object store"])
def storage(request) -> None:
    """Run the test once per storage type."""
    if request.param == "object store":
        request.getfixturevalue("object_store")


@pytest.fixture
def out(tmp_path) -> str:
    """A folder for a job's output."""
    return str(tmp_path / "out")
