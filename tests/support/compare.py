"""Compare a DataFrame with expected rows, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from forecast_lake.sinks.tables import SnapshotTable


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return SnapshotTable.open(spark, path).read()


def assert_rows_equal(df: DataFrame, expected: Iterable[dict | tuple]) -> None:
    """Assert rows match in any order, including duplicates. Dicts match by column name; extra keys are ignored."""
    columns = df.columns
    actual_rows = sorted(
        (tuple(row.values()) for row in collect_rows(df)), key=_row_sort_key
    )
    expected_rows = sorted(
        (
            tuple(row[column] for column in columns) if isinstance(row, dict) else row
            for row in expected
        ),
        key=_row_sort_key,
    )
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"{columns}\nfound    {got}\nexpected {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = [
        (value is not None, 0 if value is None or isinstance(value, float) else value)
        for value in row
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_equal(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(want) and got == want
