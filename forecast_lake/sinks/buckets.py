"""Append-only tables bucketed and sorted by a key, so that joins on that key shuffle only the other side."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecast_lake.sinks.catalog import quote_literal
from forecast_lake.sinks.tables import AppendTable, SchemaMismatchError, describe_schema

_BUCKETS_FILE = "_buckets"


class BucketedTable(AppendTable):
    """An append-only table bucketed by ``keys``, where each commit writes one sorted file per bucket.

    The number of ``buckets`` must be set before the first commit and determines the table's read parallelism in
    a join. If it is omitted, the table keeps its existing layout, bucketed or not.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str] = (),
        buckets: int | None = None,
    ):
        super().__init__(spark, path, schema)
        requested_spec = [list(keys), buckets]
        if buckets and not (self.folder.exists(_BUCKETS_FILE) or self.log.has(0)):
            self.folder.write_text(_BUCKETS_FILE, json.dumps(requested_spec))
        stored_spec = (
            json.loads(self.folder.read_text(_BUCKETS_FILE))
            if self.folder.exists(_BUCKETS_FILE)
            else [[], None]
        )
        if buckets and stored_spec != requested_spec:
            raise SchemaMismatchError(
                f"{path}: found the keys and buckets {stored_spec}, expected {requested_spec}"
            )
        self.keys, self.buckets = stored_spec

    def read_bucketed(self) -> DataFrame:
        """Read all rows, exposing the bucket spec to Spark if the table has one.

        Spark only reads bucketing metadata from its catalog, so the table is registered there with one partition
        per commit. The manifests remain the source of truth, and a missing catalog entry is recreated.
        """
        next_version = self.log.end()
        if not (self.buckets and next_version):
            return self.read_commits(range(next_version))
        table_name = f"bucketed_{self.log.open(0).id}"
        keys = ", ".join(self.keys)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({describe_schema(self.schema)}, commit_no BIGINT) USING parquet "
            f"PARTITIONED BY (commit_no) CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.buckets} BUCKETS "
            f"LOCATION {quote_literal(self.folder.path)}"
        )
        existing_partitions = {
            row[0] for row in self.spark.sql(f"SHOW PARTITIONS {table_name}").collect()
        }
        for version in range(next_version):
            if f"commit_no={version}" not in existing_partitions:
                location = quote_literal(
                    self.folder.locate(self.log.open(version).folder)
                )
                partition_clause = (
                    f"PARTITION (commit_no={version}) LOCATION {location}"
                )
                self.spark.sql(
                    f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_clause}"
                )
        return (
            self.spark.table(table_name)
            .filter(f"commit_no < {next_version}")
            .drop("commit_no")
        )

    def _save(self, df: DataFrame, path: str) -> None:
        if not self.buckets:
            return super()._save(df, path)
        # Bucketed writes require a catalog table. This one is external, so dropping it keeps the files.
        temp_table = f"writing_{uuid.uuid4().hex}"
        writer = self.file_format.writer(df.repartition(self.buckets, *self.keys))
        try:
            writer.bucketBy(self.buckets, self.keys).sortBy(self.keys).saveAsTable(
                temp_table, path=path
            )
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {temp_table}")
