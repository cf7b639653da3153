"""Tests that writes to every table type are atomic and that named batches are idempotent."""

import datetime as dt
import os
import shutil
import uuid
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from forecast_lake import schemas
from forecast_lake.plans.daily import daily_load_first_country
from forecast_lake.plans.load import load_relational_table
from forecast_lake.sinks.catalog import CatalogTable
from forecast_lake.sinks.jdbc import JdbcTable
from forecast_lake.sinks.tables import (
    AppendTable,
    DailyTable,
    SchemaMismatchError,
    SnapshotTable,
)
from tests.support import naive_files, naive_payloads
from tests.support.compare import assert_rows_equal

SCHEMA = schemas.with_max_length(
    schemas.columns(city=schemas.TEXT, date=schemas.DATE, code=schemas.INT), city=5
)
MONDAY = dt.date(2024, 3, 4)
TUESDAY = dt.date(2024, 3, 5)
ROWS = [
    ("Alder", MONDAY, 1),
    ("Alder", MONDAY, 1),
    (None, TUESDAY, None),
    (" ", TUESDAY, 3),
]


def make_in_memory_jdbc_url() -> str:
    return f"jdbc:derby:memory:db{uuid.uuid4().hex};create=true"


@pytest.fixture(
    params=[
        "files",
        "catalog",
        "database",
        "files in an object store",
        "catalog in an object store",
    ]
)
def open_table(request, spark, out):
    table_name = f"forecast_{uuid.uuid4().hex[:8]}"
    if request.param.endswith("object store"):
        request.getfixturevalue("object_store")
    return {
        "files": partial(AppendTable, spark, out),
        "catalog": partial(
            CatalogTable, spark, f"spark_catalog.default.{table_name}", location=out
        ),
        "database": partial(JdbcTable, spark, make_in_memory_jdbc_url(), table_name),
    }[request.param.split()[0]]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, SCHEMA).coalesce(2)


def refuse(written):
    raise RuntimeError(f"refused {written.count()} rows")


def test_unnamed_batches_accumulate_and_named_batches_are_idempotent(open_table, rows):
    assert_rows_equal(open_table(SCHEMA).read(), [])
    for batch in (None, None, "monday", "monday"):
        open_table(SCHEMA).append(
            rows.select("code", "city", "date", F.lit(0).alias("other")), batch
        )
    table = open_table(SCHEMA)
    assert_rows_equal(table.read(), ROWS * 3)
    assert table.has_batch("monday") and not table.has_batch("tuesday")


def test_failed_append_leaves_table_unchanged_and_can_be_retried(open_table, rows):
    table = open_table(SCHEMA)
    table.append(rows)
    failing_df = rows.withColumn(
        "code", F.expr("IF(code = 3, raise_error('lost'), code)")
    )
    with pytest.raises(Exception, match="lost"):
        table.append(failing_df, "second")
    with pytest.raises(RuntimeError, match="refused 4 rows"):
        table.append(rows, "second", audit=refuse)
    assert_rows_equal(table.read(), ROWS)
    table.append(rows, "second")
    assert_rows_equal(table.read(), ROWS * 2)


def test_rejects_schema_mismatches_and_unsafe_batch_names(open_table, rows):
    table = open_table(SCHEMA)
    with pytest.raises(SchemaMismatchError):
        open_table(schemas.BASIC_FORECAST)
    with pytest.raises(SchemaMismatchError):
        table.append(rows.withColumn("code", F.lit("text")))
    with pytest.raises(ValueError, match="batch name"):
        table.append(rows, "../it's")


@pytest.mark.parametrize("open_table", ["catalog", "database"], indirect=True)
def test_sql_tables_enforce_max_string_length(open_table, rows):
    table = open_table(SCHEMA)
    with pytest.raises(Exception, match="at most 5|length 5"):
        table.append(rows.withColumn("city", F.concat("city", F.lit("x"))))
    assert_rows_equal(table.read(), [])


def test_unbounded_string_column_accepts_long_values(spark, open_table):
    schema = schemas.columns(city=schemas.TEXT)
    rows = [("x" * 100_000,), (None,)]
    open_table(schema).append(spark.createDataFrame(rows, schema))
    assert_rows_equal(open_table(schema).read(), rows)


def test_catalog_table_discovers_existing_batches(spark, out, rows):
    AppendTable(spark, out, SCHEMA).append(rows, "earlier")
    table = CatalogTable(spark, f"forecast_{uuid.uuid4().hex}", SCHEMA, out)
    assert table.has_batch("earlier")
    assert_rows_equal(table.read(), ROWS)


def test_catalog_table_accepts_relative_location_with_spaces(spark, tmp_path, rows):
    table = CatalogTable(
        spark,
        f"forecast_{uuid.uuid4().hex}",
        SCHEMA,
        os.path.relpath(tmp_path / "the team's table"),
    )
    table.append(rows)
    assert_rows_equal(table.read(), ROWS)


def test_repeated_jdbc_upload_does_not_duplicate_rows(spark, rows, monkeypatch):
    table = JdbcTable(spark, make_in_memory_jdbc_url(), "forecast", SCHEMA)
    original_upload = table._upload
    monkeypatch.setattr(
        table, "_upload", lambda *args: [original_upload(*args) for _ in range(2)]
    )
    table.append(rows)
    assert_rows_equal(table.read(), ROWS)


def test_existing_jdbc_table_supports_uppercase_columns_and_time_type(spark):
    url = make_in_memory_jdbc_url()
    JdbcTable(spark, url, "other", SCHEMA)._execute(
        'CREATE TABLE legacy (date DATE, "HOUR" TIME, code DECIMAL(20))'
    )
    schema = schemas.columns(date=schemas.DATE, hour=schemas.TEXT, code=schemas.INT)
    rows = [(MONDAY, "02:30:00", 800), (TUESDAY, None, None)]
    table = JdbcTable(spark, url, "legacy", schema)
    table.append(spark.createDataFrame(rows, schema))
    assert_rows_equal(table.read(), rows)
    with pytest.raises(SchemaMismatchError):
        JdbcTable(
            spark,
            url,
            "legacy",
            schemas.columns(date=schemas.TEXT, hour=schemas.TEXT, code=schemas.INT),
        )


def test_relational_jobs_use_configured_database(spark, sample, configure):
    url = make_in_memory_jdbc_url()
    configure(
        {"spark.forecast_lake.jdbc.url": url, "spark.forecast_lake.table": "weather"}
    )
    load_relational_table(spark, sample.path)
    loaded_df = daily_load_first_country(spark, sample.path)
    expected = [
        *naive_files.load(sample, "load7"),
        *naive_payloads.expected_daily_strict(sample, 1, max_city=255),
    ]
    assert_rows_equal(loaded_df, expected)
    assert_rows_equal(spark.read.jdbc(url, "weather").drop("hour"), expected)
    assert (
        JdbcTable(spark, url, "weather", schemas.RELATIONAL_FORECAST)._stored["hour"]
        == "TIME"
    )


def test_snapshot_replace_is_atomic(spark, out, rows):
    table = SnapshotTable(spark, out, SCHEMA, partition_by="date")
    assert table.location() is None and table.read().isEmpty()
    table.replace(rows)
    with pytest.raises(RuntimeError, match="refused 2 rows"):
        table.replace(rows.filter("code = 1"), audit=refuse)
    assert_rows_equal(table.read(), ROWS)
    assert not any(Path(out, "_writes").iterdir())
    table.replace(table.read().filter("code = 3"))
    assert_rows_equal(table.read(), ROWS[3:])
    assert_rows_equal(spark.read.parquet(out).select(*SCHEMA.names), ROWS[3:])


def test_daily_table_overwrites_only_specified_partitions(spark, out, rows):
    table = DailyTable(spark, out, SCHEMA, "date")
    table.replace_days([MONDAY, TUESDAY], rows, version=0)
    monday_files = table.read([MONDAY]).inputFiles()
    table.replace_days([TUESDAY], rows.filter("code = 3"), version=5)
    table.replace_days([TUESDAY], rows.filter("code IS NULL"), version=5)
    assert_rows_equal(table.read(), [*ROWS[:2], ROWS[3]])
    table.replace_days([TUESDAY], rows.filter("false"))
    assert_rows_equal(table.read(), ROWS[:2])
    assert table.read().inputFiles() == monday_files
    assert table.superseded() == [
        f"file:{out}/version={version}/date={TUESDAY}" for version in (0, 5)
    ]


def test_daily_table_rebuilds_missing_index(spark, tmp_path, out, rows):
    DailyTable(spark, out, SCHEMA, "date").replace_days([MONDAY, TUESDAY], rows)
    shutil.copytree(out, tmp_path / "restored", ignore=shutil.ignore_patterns("_index"))
    assert_rows_equal(
        DailyTable(spark, str(tmp_path / "restored"), SCHEMA, "date").read([MONDAY]),
        ROWS[:2],
    )


def test_first_commit_wins_for_concurrent_writes_of_same_batch(spark, out, rows):
    table = AppendTable(spark, out, SCHEMA)
    with pytest.raises(FileExistsError):
        table.append(
            rows,
            "shared",
            audit=lambda _: table.append(rows.filter("code = 3"), "shared"),
        )
    assert_rows_equal(table.read(), ROWS[3:])
