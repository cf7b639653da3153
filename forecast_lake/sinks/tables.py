"""File-based tables with atomic commits; see :mod:`forecast_lake.sinks.commits`.

Committed data is never deleted here: superseded files remain until the storage retention policy removes them.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from functools import cache
from itertools import islice
from typing import Protocol, Self, runtime_checkable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecast_lake.formats import CSV, PARQUET, STRICT_CSV, FileFormat
from forecast_lake.schemas import TEXT, columns
from forecast_lake.sinks.commits import Commit, CommitLog, UncommittedFiles, new_write
from forecast_lake.sinks.folders import Folder

# Write-audit-publish hook: validates staged rows before the commit and raises to roll them back.
Audit = Callable[[DataFrame], None]

# A date, or a path-safe label for a subset of a date's rows.
PartitionValue = dt.date | str


class SchemaMismatchError(ValueError):
    """Raised when a table or an incoming DataFrame does not match the declared schema."""


class Target(Protocol):
    """Interface for tables that a load can append to."""

    schema: StructType

    def has_batch(self, batch: str) -> bool:
        """Return whether a batch with this name has been committed."""

    def append(
        self, df: DataFrame, batch: str | None = None, audit: Audit | None = None
    ) -> None:
        """Append ``df`` atomically. Named batches are idempotent; unnamed batches are always appended."""

    def read(self) -> DataFrame:
        """Read the committed rows."""


@runtime_checkable
class FileTarget(Target, Protocol):
    """A target backed by Parquet files under ``folder`` that can commit staged files without rewriting them."""

    folder: Folder

    def adopt(
        self,
        staged: UncommittedFiles,
        batch: str | None = None,
        audit: Audit | None = None,
    ) -> None:
        """Like ``append``, but commit staged files. They must have the table's columns and may have extra ones."""


def resolve_batch_name(batch: str | None) -> str:
    """Return ``batch`` after validating that it is safe in paths and SQL, or a unique name if it is None."""
    if batch is None:
        return uuid.uuid4().hex
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]{0,99}", batch):
        raise ValueError(
            f"a batch name takes up to 100 letters, digits, '_', '.' and '-': {batch!r}"
        )
    return batch


def describe_schema(schema: StructType) -> str:
    """Format the schema as comma-separated column names and types, in order."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )


def require_columns(actual: str, expected: str, context: str) -> None:
    """Raise :class:`SchemaMismatchError` if the two schema descriptions differ."""
    if actual != expected:
        raise SchemaMismatchError(
            f"{context}: found columns ({actual}), expected ({expected})"
        )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` from ``df`` by name. Types are validated but never cast."""
    selected_df = df.selectExpr(*(f"`{name}`" for name in schema.names))
    require_columns(
        describe_schema(selected_df.schema), describe_schema(schema), "rows to write"
    )
    return selected_df


class _FileTable:
    """Base class for file-based tables. Creates the table if it does not exist and raises on a schema mismatch."""

    _COLUMNS_FILE = "_columns"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
        file_format: FileFormat = PARQUET,
    ):
        self.spark = spark
        self.schema = schema
        self.partition_by = partition_by
        self.file_format = file_format
        self.folder = Folder(spark, path)
        self.log = CommitLog(self.folder)
        if self._has_only_foreign_data():
            raise ValueError(
                f"{path} has data but no manifests; read it with plain Spark into a new table"
            )
        if self.folder.exists(self._COLUMNS_FILE) or not self._create():
            require_columns(
                self.folder.read_text(self._COLUMNS_FILE), describe_schema(schema), path
            )

    @classmethod
    def open(cls, spark: SparkSession, path: str, **options) -> Self | None:
        """Open the table at ``path`` with its stored schema, or return None if it does not exist."""
        folder = Folder(spark, path)
        if not (folder.is_present() and folder.exists(cls._COLUMNS_FILE)):
            return None
        return cls(
            spark,
            path,
            StructType.fromDDL(folder.read_text(cls._COLUMNS_FILE)),
            **options,
        )

    def _has_only_foreign_data(self) -> bool:
        """Return whether the folder has data files but no commit log.

        The log is rechecked at the end because a concurrent writer may have made the first commit meanwhile.
        """
        if self.log.exists() or not self.folder.is_present():
            return False
        has_data = any(
            file.endswith(f".{self.file_format.name}")
            for file in self.folder.files(".")
        )
        return has_data and not self.log.exists()

    def _create(self) -> bool:
        with suppress(FileExistsError):
            self.folder.write_text(self._COLUMNS_FILE, describe_schema(self.schema))
            return True
        return False

    @contextmanager
    def _drafted(self, df: DataFrame) -> Iterator[UncommittedFiles]:
        with new_write(self.folder) as write:
            self._save(conform_to_schema(df, self.schema), write.path)
            yield write.draft()

    def _save(self, df: DataFrame, path: str) -> None:
        self.file_format.writer(df).save(path, partitionBy=self.partition_by)

    def _audit(self, staged: UncommittedFiles, audit: Audit | None) -> None:
        if audit:
            audit(self.file_format.scan(self.spark, staged.paths(), self.schema))

    def _scan(
        self, relative_paths: Iterable[str], base_path: str | None = None
    ) -> DataFrame:
        paths = list(map(self.folder.locate, relative_paths))
        return self.file_format.scan(
            self.spark, paths, self.schema, base_path and self.folder.locate(base_path)
        )


class AppendTable(_FileTable):
    """A :class:`FileTarget` with commits numbered from 0, stored in ``batch=<name>`` folders plain Spark can read."""

    def batches(self) -> list[str]:
        """Return the batch names in commit order."""
        return [self.log.notes(version)["batch"] for version in range(self.log.end())]

    def has_batch(self, batch: str) -> bool:
        return self._number_of(batch) is not None

    def append(
        self,
        df: DataFrame,
        batch: str | None = None,
        audit: Audit | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Append ``df`` atomically, storing ``notes`` as commit metadata."""
        batch = resolve_batch_name(batch)
        if not self.has_batch(batch):
            with self._drafted(df) as staged:
                self._commit(staged, batch, audit, notes)

    def adopt(
        self,
        staged: UncommittedFiles,
        batch: str | None = None,
        audit: Audit | None = None,
    ) -> None:
        batch = resolve_batch_name(batch)
        if not self.has_batch(batch):
            self._declare_columns()
            self._commit(staged, batch, audit)

    def read(self, batches: Iterable[str] | None = None) -> DataFrame:
        """Read the committed rows, optionally limited to the named batches."""
        return self.read_commits(
            range(self.log.end()) if batches is None else map(self._number_of, batches)
        )

    def read_commits(self, versions: Iterable[int]) -> DataFrame:
        """Read the given commits without listing or opening any others."""
        return self._scan(
            name for commit in self.log.open_all(versions) for name in commit.names()
        )

    def location(self, batch: str) -> str:
        """Return the folder that holds a committed batch's files."""
        return self.folder.locate(self.log.open(self._number_of(batch)).folder)

    def _number_of(self, batch: str) -> int | None:
        """Return the batch's commit version, or None if it has not been committed.

        Writers index each version they attempt under the batch name, which avoids scanning the log.
        """
        candidates = (
            self.folder.versions(f"_batches/{batch}")
            if self.folder.exists(f"_batches/{batch}")
            else []
        )
        return next(
            (
                v
                for v in candidates
                if self.log.has(v) and self.log.open(v).notes["batch"] == batch
            ),
            None,
        )

    def _commit(
        self,
        staged: UncommittedFiles,
        batch: str,
        audit: Audit | None,
        notes: Mapping | None = None,
    ) -> None:
        self._audit(staged, audit)
        while True:
            version = self.log.end()
            if self.has_batch(batch):
                raise FileExistsError(
                    f"another writer committed the batch {batch} to {self.folder.path} first"
                )
            self.folder.make(f"_batches/{batch}/version={version}")
            with suppress(FileExistsError):
                return self.log.put(
                    version, staged, f"batch={batch}", {**(notes or {}), "batch": batch}
                )

    def _declare_columns(self) -> None:
        """Write the Parquet summary file, whose schema external readers prefer over that of the data files."""
        if not self.folder.exists("_common_metadata"):
            buffer = io.BytesIO()
            spark_metadata = {
                "org.apache.spark.sql.parquet.row.metadata": self.schema.json()
            }
            pq.write_metadata(
                to_arrow_schema(self.schema).with_metadata(spark_metadata), buffer
            )
            with suppress(FileExistsError):
                self.folder.write_text("_common_metadata", buffer.getvalue())


class SnapshotTable(_FileTable):
    """A table that is fully overwritten by each commit. Plain Spark reads only the current ``version=<n>`` folder.

    Immediately after a commit, earlier versions are moved to ``_replaced``, which readers skip.
    """

    def version(self) -> int | None:
        """Return the current version, which increases with each overwrite, or None before the first commit."""
        next_version = self.log.end()
        return next_version - 1 if next_version else None

    def current(self) -> Commit | None:
        """Return the manifest of the current snapshot, if any."""
        version = self.version()
        return None if version is None else self.log.open(version)

    def location(self) -> str | None:
        """Return the folder of the current snapshot, or None if nothing has been published yet."""
        current = self.current()
        return current and self.folder.locate(current.folder)

    def paths(self) -> list[str]:
        """Return the paths to read for the current snapshot."""
        current = self.current()
        return list(map(self.folder.locate, current.names())) if current else []

    def replace(
        self, df: DataFrame, audit: Audit | None = None, notes: Mapping | None = None
    ) -> None:
        """Overwrite the table with ``df``, storing ``notes`` as commit metadata."""
        with self._drafted(df) as staged:
            self.adopt(staged, audit, notes)

    def adopt(
        self,
        staged: UncommittedFiles,
        audit: Audit | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Like :meth:`replace`, but commit files that are already staged."""
        self._audit(staged, audit)
        version = self.log.end()
        self.log.put(version, staged, f"version={version}", notes or {})
        for old_version in self.folder.versions() if version else []:
            if old_version < version:
                self.folder.make("_replaced")
                self.folder.rename(
                    f"version={old_version}", f"_replaced/version={old_version}"
                )

    def read(self) -> DataFrame:
        current = self.current()
        return (
            self._scan(current.names(), current.folder) if current else self._scan([])
        )


class _PartitionedTable(_FileTable):
    """A versioned table in which each commit has a folder per affected partition (a day or a subset of one).

    ``_index`` maps each partition to the commits that affect it, so the cost of reading a partition does
    not depend on the number of unrelated commits and partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_by: str
    ):
        super().__init__(spark, path, schema, partition_by=partition_by)
        if not self.folder.exists("_index/complete"):
            for version in self.log.numbers():
                self._note(self.log.notes(version)["parts"], version)
            self.folder.make("_index/complete")

    def has_version(self, version: int) -> bool:
        """Return whether this version has been committed."""
        return self.log.has(version)

    def next_version(self) -> int:
        """Return the highest committed version plus one, or 0 if there are no commits."""
        return max(self.log.numbers(), default=-1) + 1

    def _add(
        self, partitions: Collection[PartitionValue], df: DataFrame, version: int
    ) -> None:
        if partitions and not self.has_version(version):
            # Update the index first. Readers ignore entries whose commit never completed.
            self._note(partitions, version)
            with self._drafted(df.hint("rebalance", self.partition_by)) as staged:
                self.log.put(
                    version,
                    staged,
                    f"version={version}",
                    {"parts": list(map(str, partitions))},
                )

    def _note(self, partitions: Iterable[PartitionValue], version: int) -> None:
        for partition in partitions:
            self.folder.make(f"_index/part={partition}/version={version}")

    def _histories(
        self, partitions: Iterable[PartitionValue] | None
    ) -> Iterator[tuple[str, Iterator[Commit]]]:
        """Yield each partition's subfolder and its commits, newest first. None selects all partitions."""
        load_commit = cache(
            lambda version: self.has_version(version) and self.log.open(version)
        )

        def get_history(partition: str) -> Iterator[Commit]:
            commits = map(
                load_commit, reversed(self.folder.versions(f"_index/part={partition}"))
            )
            return (
                commit
                for commit in commits
                if commit and partition in commit.notes["parts"]
            )

        for partition in (
            self.folder.labels("part", "_index") if partitions is None else partitions
        ):
            if self.folder.exists(f"_index/part={partition}"):
                yield f"{self.partition_by}={partition}", get_history(str(partition))

    def _read(
        self, partitions: Iterable[PartitionValue] | None, max_commits: int | None
    ) -> DataFrame:
        """Read the latest ``max_commits`` commits of each partition, or all of its commits if None."""
        path_groups = (
            commit.names(subfolder)
            for subfolder, history in self._histories(partitions)
            for commit in islice(history, max_commits)
        )
        return self._scan([path for paths in path_groups for path in paths], ".")


class DailyLog(_PartitionedTable):
    """An append-only table partitioned by day, so readers scan only the days they need."""

    def append(
        self, days: Collection[PartitionValue], df: DataFrame, version: int
    ) -> DataFrame:
        """Append ``df`` unless ``version`` is already committed, and return that version's rows.

        Every row of ``df`` must belong to one of ``days``.
        """
        self._add(days, df, version)
        return self._scan(
            self.log.open(version).names() if self.has_version(version) else [], "."
        )

    def read(self, days: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read all rows, optionally limited to the given days."""
        return self._read(days, None)


class DailyTable(_PartitionedTable):
    """A table in which each commit overwrites selected day partitions. Reads use each day's latest version."""

    def read(self, days: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the given days."""
        return self._read(days, 1)

    def superseded(self) -> list[str]:
        """Return the folders superseded by later versions, which a retention job may remove."""
        old_versions = (
            (commit, subfolder)
            for subfolder, history in self._histories(None)
            for commit in islice(history, 1, None)
        )
        return sorted(
            self.folder.locate(f"{commit.folder}/{subfolder}")
            for commit, subfolder in old_versions
            if commit.names(subfolder)
        )

    def replace_days(
        self,
        days: Collection[PartitionValue],
        df: DataFrame,
        version: int | None = None,
    ) -> None:
        """Overwrite the partitions for ``days`` with ``df``; a day with no rows is emptied.

        Passing an explicit ``version`` makes retries idempotent: an already committed version is skipped.
        """
        self._add(days, df, self.next_version() if version is None else version)


def publish(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    file_format: FileFormat = PARQUET,
    audit: Audit | None = None,
) -> DataFrame:
    """Overwrite the snapshot table at ``path`` with ``df`` and return the rows read back from it."""
    table = SnapshotTable(df.sparkSession, path, df.schema, partition_by, file_format)
    table.replace(df, audit)
    return table.read()


def write_csv(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Publish ``df`` as CSV files with a header, optionally partitioned by a column; see :func:`publish`."""
    return publish(df, path, partition_by, CSV)


def open_csv_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Open the table written by :func:`write_csv` at ``path``. Raises if nothing has been published there."""
    table = SnapshotTable.open(spark, path, file_format=STRICT_CSV)
    if table is None or table.version() is None:
        raise FileNotFoundError(f"no CSV files have been saved at {path}")
    return table


def read_csv(spark: SparkSession, path: str, as_text: bool = False) -> DataFrame:
    """Read the latest :func:`write_csv` output at ``path``, typed or as strings. Malformed records fail the read."""
    table = open_csv_table(spark, path)
    schema = (
        columns(**dict.fromkeys(table.schema.names, TEXT)) if as_text else table.schema
    )
    return STRICT_CSV.scan(spark, table.paths(), schema, table.location())
