"""Read and write on-disk Parquet test lakes without Spark."""

from __future__ import annotations

from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from forecast_lake.schemas import LAKE_TABLES


class Lake:
    def __init__(self, folder: Path):
        self.path = str(folder)

    @classmethod
    def write(cls, folder: Path, **tables: list[dict]) -> Lake:
        """Write the given rows and return the lake. Omitted tables are empty and omitted columns are null."""
        folder.mkdir(parents=True, exist_ok=True)
        for name in LAKE_TABLES:
            write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
        return cls(folder)

    @cache
    def __getitem__(self, table: str) -> list[dict]:
        return pq.read_table(f"{self.path}/{table}.parquet").to_pylist()

    def sql(self, query: str) -> list[dict]:
        with duckdb.connect() as connection:
            for name in LAKE_TABLES:
                connection.read_parquet(f"{self.path}/{name}.parquet").create_view(name)
            result = connection.sql(query)
            return [dict(zip(result.columns, row)) for row in result.fetchall()]


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(LAKE_TABLES[table])), path
    )
