"""A streaming source that uses the commit versions of landing tables as offsets.

Spark's file source lists the whole table on every trigger and tracks every file it has seen. This source
tracks one version per table and checks only for newer manifests. It emits commit ranges, so Spark's
native Parquet reader can then scan just the files in those commits.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator, Mapping
from urllib.parse import quote

from pyarrow.fs import FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader
from pyspark.sql.types import StructType

from forecast_lake.functions.searches import find_first_missing
from forecast_lake.functions.storage import locate

# Spark runs the reader in a separate Python process, where this package may not be installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps each table to its next commit version.
Offset = dict[str, int]


def read_commit_stream(
    spark: SparkSession,
    logs: Mapping[str, str],
    until: Offset | None = None,
    max_commits: int | None = None,
) -> DataFrame:
    """Return a stream with one row per micro-batch and ``table``, holding the commit range ``[start, end)``.

    ``logs`` maps each table to its manifest path prefix. If ``until`` is set, the stream stops at that offset
    without accessing the manifests; otherwise they must be on storage that Arrow supports.
    """
    spark.dataSource.register(CommitSource)
    reader_config = json.dumps(
        {"logs": logs, "until": until, "max_commits": max_commits}
    )
    return (
        spark.readStream.format(CommitSource.name())
        .option("reader", reader_config)
        .load()
    )


class CommitReader(SimpleDataSourceStreamReader):
    """A stream reader that advances each table's offset by up to ``max_commits`` per micro-batch."""

    def __init__(
        self,
        logs: Mapping[str, str],
        until: Offset | None = None,
        max_commits: int | None = None,
    ):
        self.logs = logs
        self.until = until
        self.max_commits = max_commits or sys.maxsize

    def initialOffset(self) -> Offset:
        return dict.fromkeys(self.logs, 0)

    def read(self, start: Offset) -> tuple[Iterator[tuple], Offset]:
        end = {
            table: min(self._end(table, version), version + self.max_commits)
            for table, version in start.items()
        }
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start: Offset, end: Offset) -> Iterator[tuple]:
        return iter(
            [(table, start[table], end[table]) for table in self.logs]
            if end != start
            else []
        )

    def _end(self, table: str, start_version: int) -> int:
        if self.until:
            return max(self.until[table], start_version)
        fs, prefix = locate(quote(self.logs[table], safe="/:=@"))
        return find_first_missing(
            lambda version: fs.get_file_info(f"{prefix}{version}").type
            == FileType.File,
            start_version,
        )


class CommitSource(DataSource):
    """A Python data source that exposes :class:`CommitReader` to Spark."""

    @classmethod
    def name(cls) -> str:
        return "forecast_lake_commits"

    def schema(self) -> str:
        return "`table` string, start bigint, `end` bigint"

    def simpleStreamReader(self, schema: StructType) -> CommitReader:
        return CommitReader(**json.loads(self.options["reader"]))
