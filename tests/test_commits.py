"""Test that commits are atomic at every writer crash point, with or without directory rename support."""

import datetime as dt
import shutil
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from forecast_lake import schemas
from forecast_lake.functions.searches import find_first_missing
from forecast_lake.plans import daily
from forecast_lake.plans.recovery import SimulatedCrash
from forecast_lake.sinks.commits import write_apart
from forecast_lake.sinks.folders import Folder
from forecast_lake.sinks.slices import PartitionedSnapshotTable
from forecast_lake.sinks.tables import AppendTable, DailyTable, SnapshotTable
from tests.support import naive_payloads
from tests.support.compare import assert_rows_equal

SCHEMA = schemas.columns(id=schemas.LONG, day=schemas.DATE)
DAYS = [dt.date(2024, 3, 4), dt.date(2024, 3, 5)]

# Per table type: class, extra constructor args, write function, and expected ids after writing ids 0-3, then 4-9.
TABLE_CASES = {
    "append": (
        AppendTable,
        (),
        lambda table, df, n: table.append(df, f"load-{n}"),
        range(10),
    ),
    "snapshot": (
        SnapshotTable,
        ("day",),
        lambda table, df, n: table.replace(df),
        range(4, 10),
    ),
    "daily": (
        DailyTable,
        ("day",),
        lambda table, df, n: table.replace_days(DAYS, df, n),
        range(4, 10),
    ),
}


def create_range_df(spark, start, end):
    return spark.range(start, end, 1, 2).selectExpr(
        "id", f"DATE '{DAYS[0]}' + int(id % 2) AS day"
    )


def read_sorted_ids(table):
    return sorted(row.id for row in table.read().collect())


def inject_crash_after(monkeypatch, steps):
    """Raise SimulatedCrash immediately after ``steps`` storage mutations."""
    step_counter = count(1)

    def wrap_with_crash(operation):
        def wrapper(*args):
            operation(*args)
            if next(step_counter) == steps:
                raise SimulatedCrash

        return wrapper

    for name in ("make", "rename", "discard", "_create", "_link"):
        monkeypatch.setattr(Folder, name, wrap_with_crash(getattr(Folder, name)))


@pytest.mark.parametrize("kind", TABLE_CASES)
def test_commit_is_atomic_at_every_crash_point(
    spark, tmp_path, monkeypatch, storage, kind
):
    table_type, table_args, write, expected_ids = TABLE_CASES[kind]
    write(
        table_type(spark, str(tmp_path / "before"), SCHEMA, *table_args),
        create_range_df(spark, 0, 4),
        0,
    )
    states = []
    for steps in count(1):
        path = str(shutil.copytree(tmp_path / "before", tmp_path / f"stop-{steps}"))
        table = table_type(spark, path, SCHEMA, *table_args)
        with monkeypatch.context() as patch:
            inject_crash_after(patch, steps)
            try:
                write(table, create_range_df(spark, 4, 10), 1)
                break
            except SimulatedCrash:
                pass
        states.append(read_sorted_ids(table))
        write(table, create_range_df(spark, 4, 10), 1)
        assert read_sorted_ids(table) == list(expected_ids)
    commit_index = states.index(list(expected_ids))
    assert commit_index and states == [[0, 1, 2, 3]] * commit_index + [
        list(expected_ids)
    ] * (len(states) - commit_index)


def test_uncommitted_file_from_late_task_is_ignored(spark, out, object_store):
    table = AppendTable(spark, out, SCHEMA)
    table.append(create_range_df(spark, 0, 4))
    part_file = next(Path(out).rglob("part-*.parquet"))
    shutil.copy(part_file, part_file.with_name("part-late.parquet"))
    assert read_sorted_ids(table) == [0, 1, 2, 3]


def test_commit_conflict_retries_with_next_version(spark, out, monkeypatch, storage):
    table = AppendTable(spark, out, SCHEMA)
    other_writer = AppendTable(spark, out, SCHEMA)
    original_put = table.log.put
    monkeypatch.setattr(
        table.log,
        "put",
        lambda *args: other_writer.append(create_range_df(spark, 0, 2), "rival")
        or original_put(*args),
    )
    table.append(create_range_df(spark, 2, 4), "own", notes={"top": 3})
    assert table.batches() == ["rival", "own"] and read_sorted_ids(table) == [
        0,
        1,
        2,
        3,
    ]
    assert table.log.notes(1) == {"batch": "own", "top": 3}


def test_concurrent_writers_do_not_lose_commits(spark, out):
    table = AppendTable(spark, out, SCHEMA)
    df = create_range_df(spark, 0, 40).selectExpr("*", "id AS writer")
    with write_apart(
        df, table.folder, "writer", range(40)
    ) as staged_writes, ThreadPoolExecutor(8) as pool:
        list(pool.map(table.adopt, staged_writes))
    assert read_sorted_ids(table) == list(range(40))


def test_commit_succeeds_when_upload_retry_conflicts_with_first_attempt(
    spark, out, monkeypatch, object_store
):
    table = AppendTable(spark, out, SCHEMA)
    original_create = Folder._create
    monkeypatch.setattr(
        Folder, "_create", lambda *args: [original_create(*args) for _ in range(2)]
    )
    table.append(create_range_df(spark, 0, 2))
    assert read_sorted_ids(table) == [0, 1]


def test_opening_table_with_data_but_no_manifests_raises(spark, tmp_path, out):
    AppendTable(spark, out, SCHEMA).append(create_range_df(spark, 0, 2))
    copy_path = shutil.copytree(
        out, tmp_path / "copy", ignore=shutil.ignore_patterns("_commits")
    )
    with pytest.raises(ValueError, match="no manifests"):
        AppendTable(spark, str(copy_path), SCHEMA)


def test_daily_load_works_without_rename_support(spark, awkward, object_store):
    assert_rows_equal(
        daily.daily_load_wide(spark, awkward.path),
        naive_payloads.expected_daily_wide(awkward),
    )


@given(st.integers(0, 10**9), st.integers(0, 10**6))
def test_find_first_missing_uses_logarithmic_probe_count(start, length):
    probes = []
    assert (
        find_first_missing(lambda n: probes.append(n) or n < start + length, start)
        == start + length
    )
    assert min(probes) == start and len(probes) <= 2 * length.bit_length() + 1


def test_partitions_are_replaced_independently_and_unlisted_partitions_raise(
    spark, out, storage
):
    table = PartitionedSnapshotTable(spark, out, SCHEMA, "day")
    assert read_sorted_ids(table) == []
    table.replace(DAYS, create_range_df(spark, 0, 4))
    with pytest.raises(ValueError, match=str(DAYS[1])):
        table.replace(DAYS[:1], create_range_df(spark, 4, 8))
    table.replace(DAYS[:1], create_range_df(spark, 8, 9))
    assert_rows_equal(table.read(), [(8, DAYS[0]), (1, DAYS[1]), (3, DAYS[1])])
    table.replace(DAYS[1:], create_range_df(spark, 0, 0))
    assert read_sorted_ids(table) == [8]
