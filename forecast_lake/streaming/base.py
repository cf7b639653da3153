"""Base class for streaming jobs that read ingested files and write idempotent commits."""

from __future__ import annotations

import sys
from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from forecast_lake.schemas import LAKE_TABLES
from forecast_lake.sinks.commits import CommitLog
from forecast_lake.sinks.folders import Folder
from forecast_lake.sources.commit_stream import Offset, read_commit_stream
from forecast_lake.sources.lake import LandedTable, read_table
from forecast_lake.workspace import tidily

_STARTED_MARKER = "_started"

# Maps each source table name to its new rows.
MicroBatch = Mapping[str, DataFrame]


class StreamJob(ABC):
    """Streams ``tables`` from a landing directory with the lake layout and writes its own tables to ``out``.

    Tables written by this library are tracked by commit number, so the cost per trigger stays constant over
    time. External plain Parquet files use Spark's file source, which must track every file it has seen.
    An existing checkpoint cannot switch between the two source types.
    """

    tables: tuple[str, ...]

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.out = out

    @abstractmethod
    def source(self, inputs: MicroBatch) -> DataFrame:
        """Build the job's input from the new source rows, using only row-wise transformations."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(
        self, landing_path: str, interval: str, per_batch: int | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint and keep running, with up to ``per_batch`` commits or plain files per trigger."""
        return (
            self._stream(landing_path, self._logs(landing_path), per_batch)
            .trigger(processingTime=interval)
            .start()
        )

    def catch_up(
        self,
        landing_path: str,
        per_batch: int | None = None,
        before_commit: int = sys.maxsize,
    ) -> None:
        """Process data added since the last run, optionally only commits before ``before_commit``, then stop."""
        if not (logs := self._logs(landing_path)):
            return (
                self._stream(landing_path, logs, per_batch)
                .trigger(availableNow=True)
                .start()
                .awaitTermination()
            )
        end_offset = {
            table: min(log.end(), before_commit) for table, log in logs.items()
        }
        # Starting a query takes seconds, so skip it when there are no new commits.
        marker_folder = Folder(self.spark, f"{self.out}/checkpoint/reached")
        marker = "-".join(map(str, end_offset.values()))
        if marker_folder.exists(marker):
            return
        query = self._stream(landing_path, logs, per_batch, end_offset).start()
        try:
            query.processAllAvailable()
            if query.isActive:
                marker_folder.make(marker)
        finally:
            query.stop()

    def _logs(self, landing_path: str) -> dict[str, CommitLog]:
        """Return each source table's commit log, or an empty dict if any table consists of plain files."""
        source_tables = {
            name: LandedTable.open(self.spark, f"{landing_path}/{name}.parquet")
            for name in self.tables
        }
        if all(source_tables.values()):
            return {name: table.log for name, table in source_tables.items()}
        if any(
            table and not table.folder.renames_atomically
            for table in source_tables.values()
        ):
            raise ValueError(
                f"on an object store, the tables {self.tables} must be all plain files or all committed"
            )
        return {}

    def _stream(
        self,
        landing_path: str,
        logs: Mapping[str, CommitLog],
        per_batch: int | None,
        end_offset: Offset | None = None,
    ) -> DataStreamWriter:
        folder = Folder(self.spark, self.out)
        if folder.exists(_STARTED_MARKER) and not folder.exists("checkpoint"):
            # Batch IDs would restart from zero, and the tables would skip those batches as already committed.
            raise RuntimeError(
                f"{self.out} has lost its checkpoint; restore it or start in a new folder"
            )
        if logs:
            commit_ranges = read_commit_stream(
                self.spark,
                {name: log.prefix for name, log in logs.items()},
                end_offset,
                per_batch,
            )
            writer = commit_ranges.writeStream.foreachBatch(
                partial(self._on_commits, landing_path)
            )
        else:
            source_df = self.source(
                {
                    name: self._follow_files(landing_path, name, per_batch)
                    for name in self.tables
                }
            )
            writer = source_df.writeStream.foreachBatch(self._on_batch)
        return writer.option("checkpointLocation", f"{self.out}/checkpoint")

    def _follow_files(
        self, landing_path: str, table: str, per_batch: int | None
    ) -> DataFrame:
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        reader = self.spark.readStream.schema(LAKE_TABLES[table]).options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        if per_batch:
            reader = reader.option("maxFilesPerTrigger", per_batch)
        return reader.parquet(f"{landing_path}/{table}.parquet")

    def _on_commits(
        self, landing_path: str, commit_ranges: DataFrame, batch_id: int
    ) -> None:
        inputs = {
            table: read_table(self.spark, landing_path, table, range(*bounds))
            for table, *bounds in commit_ranges.collect()
        }
        if inputs:
            self._on_batch(self.source(inputs), batch_id)

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        Folder(self.spark, self.out).make(_STARTED_MARKER)
        with tidily(self.spark):
            self.apply(batch, batch_id)
