"""A partitioned table with atomic per-partition overwrites."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecast_lake.formats import PARQUET, FileFormat
from forecast_lake.sinks.commits import write_apart
from forecast_lake.sinks.folders import Folder
from forecast_lake.sinks.tables import (
    Audit,
    PartitionValue,
    SnapshotTable,
    conform_to_schema,
)


class PartitionedSnapshotTable:
    """A table that stores each partition as a snapshot table under ``<partition_by>=<value>``.

    Similar to Spark's dynamic partition overwrite, except that each partition is replaced atomically
    and a targeted partition that receives no rows is emptied.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str,
        file_format: FileFormat = PARQUET,
    ):
        self.spark = spark
        self.schema = schema
        self.by = partition_by
        self.file_format = file_format
        self.folder = Folder(spark, path)

    def slice(self, partition: PartitionValue) -> SnapshotTable:
        """Return the snapshot table for one partition, without the partition column."""
        data_schema = StructType(
            [field for field in self.schema if field.name != self.by]
        )
        return SnapshotTable(
            self.spark,
            self.folder.locate(f"{self.by}={partition}"),
            data_schema,
            file_format=self.file_format,
        )

    def replace(
        self,
        partitions: Collection[PartitionValue],
        df: DataFrame,
        audit: Audit | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``df``, using a single write and one commit per partition."""
        with write_apart(
            conform_to_schema(df, self.schema),
            self.folder,
            self.by,
            partitions,
            self.file_format,
        ) as staged_partitions:
            for partition, staged in zip(partitions, staged_partitions):
                self.slice(partition).adopt(staged, audit, notes)

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the given partitions."""
        if partitions is None:
            partitions = self.folder.labels(self.by) if self.folder.is_present() else []
        paths = [
            path for partition in partitions for path in self.slice(partition).paths()
        ]
        return self.file_format.scan(self.spark, paths, self.schema, self.folder.path)
