"""Access the data lake, a directory with one Parquet dataset, ``<name>.parquet``, per ingested table.

A dataset is either plain files or a table that this library writes with atomic commits. A lake can have an
origin: another lake that serves as a fallback for missing tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecast_lake.formats import PARQUET
from forecast_lake.operators.answers import REQUEST_KEY
from forecast_lake.operators.pages import PAGE_KEY, with_cells
from forecast_lake.operators.payloads import with_payload
from forecast_lake.schemas import LAKE_TABLES
from forecast_lake.sinks.buckets import BucketedTable
from forecast_lake.sinks.folders import Folder
from forecast_lake.sinks.tables import Audit

_ORIGIN_FILE = "_origin"


class _AttemptTableSpec(NamedTuple):
    """The key columns of a request attempt table, and the ``column`` that ``parse`` derives from the body."""

    keys: list[str]
    column: str
    parse: Callable[[DataFrame], DataFrame]


_ATTEMPT_TABLE_SPECS = {
    "city_pages": _AttemptTableSpec(PAGE_KEY, "cells", with_cells),
    "forecast_responses": _AttemptTableSpec(REQUEST_KEY, "payload", with_payload),
}


@dataclass(frozen=True)
class StorageOptions:
    """Storage options for new city page and response tables. Both add a one-time cost at ingestion.

    ``parsed`` stores a parsed column alongside the raw body, so downstream jobs do not parse it again.
    ``buckets`` buckets the table, so finding a request's latest attempt does not shuffle the stored data.
    """

    parsed: bool = False
    buckets: int | None = None


class LandedTable(BucketedTable):
    """An ingestion table that parses response bodies on append if its schema has a parsed column."""

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        lake: str,
        name: str,
        schema: StructType | None = None,
        arrangement: StorageOptions = StorageOptions(),
    ) -> LandedTable:
        """Open the existing table, or create it with ``schema``, which defaults to the declared schema."""
        path = f"{lake}/{name}.parquet"
        schema = schema or LAKE_TABLES[name]
        spec = _ATTEMPT_TABLE_SPECS.get(name)
        bucket_options = (
            {"keys": spec.keys, "buckets": arrangement.buckets} if spec else {}
        )
        if existing := cls.open(spark, path, **bucket_options):
            return existing
        if spec and arrangement.parsed:
            schema = spec.parse(PARQUET.scan(spark, [], schema)).schema
        return cls(spark, path, schema, **bucket_options)

    def append(
        self,
        df: DataFrame,
        batch: str | None = None,
        audit: Audit | None = None,
        notes: Mapping | None = None,
    ) -> None:
        for spec in _ATTEMPT_TABLE_SPECS.values():
            if spec.column in self.schema.names and spec.column not in df.columns:
                df = spec.parse(df)
        super().append(df, batch, audit, notes)


def read_table(
    spark: SparkSession, lake: str, name: str, commits: Iterable[int] | None = None
) -> DataFrame:
    """Read a lake table, or only the given ``commits``, with its declared columns and any parsed column.

    Fails fast if the table does not exist.
    """
    folder = Folder(spark, lake)
    path = f"{lake}/{name}.parquet"
    schema = LAKE_TABLES[name]
    if not folder.exists(f"{name}.parquet") and folder.exists(_ORIGIN_FILE):
        return read_table(spark, folder.read_text(_ORIGIN_FILE), name, commits)
    if (table := LandedTable.open(spark, path)) is None:
        return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)
    df = table.read_bucketed() if commits is None else table.read_commits(commits)
    parsed_columns = (
        spec.column
        for spec in _ATTEMPT_TABLE_SPECS.values()
        if spec.column in df.columns
    )
    missing_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in schema
        if field.name not in df.columns
    }
    return df.withColumns(missing_columns).selectExpr(*schema.names, *parsed_columns)


def read_staged(spark: SparkSession, lake: str, layout: str) -> DataFrame:
    """Read the staged CSV files with the given layout."""
    return read_table(spark, lake, "staged_files").filter(F.col("layout") == layout)


def set_origin(spark: SparkSession, lake: str, origin: str) -> None:
    """Set ``origin`` as the fallback for tables missing from ``lake``. It cannot be changed once set."""
    folder = Folder(spark, lake)
    origin = Folder(spark, origin).path
    if origin != folder.path and not folder.exists(_ORIGIN_FILE):
        folder.write_text(_ORIGIN_FILE, origin)
    if origin == folder.path or folder.read_text(_ORIGIN_FILE) != origin:
        raise ValueError(f"{origin} cannot be the origin of {lake}")
