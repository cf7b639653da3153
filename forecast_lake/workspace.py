"""Scratch space for intermediate tables, on storage shared by all executors."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from forecast_lake.session import settings
from forecast_lake.sinks.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Takes the same arguments as ``materialize`` and returns the DataFrame read back from storage.
Materializer = Callable[..., DataFrame]

_current_materializer: ContextVar[Materializer | None] = ContextVar(
    "keep_for_now", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="forecast-lake-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/forecast-lake/{purpose}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, purpose: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back.

    This truncates the lineage in a way that survives executor loss, and gives later joins accurate size statistics.
    The table is only cleaned up if this is called inside :func:`tidily`.
    """
    if materializer := _current_materializer.get():
        return materializer(rows, purpose, partition_by)
    return _write_and_read(
        rows, new_temp_path(rows.sparkSession, purpose), partition_by
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a variant of :func:`materialize` for a job's intermediate tables, which are deleted on exit."""
    folder = Folder(spark, f"{get_shared_folder(spark)}/forecast-lake")
    with folder.temporary("scratch") as name:

        def materialize_scratch(
            rows: DataFrame, purpose: str, partition_by: str | None = None
        ) -> DataFrame:
            return _write_and_read(
                rows,
                folder.locate(f"{name}/{purpose}-{uuid.uuid4().hex}"),
                partition_by,
            )

        yield materialize_scratch


@contextmanager
def tidily(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that this thread wrote with :func:`materialize` inside the block.

    DataFrames returned by operators read from these tables, so write them out before the block ends.
    """
    with scratch_tables(spark) as materializer:
        token = _current_materializer.set(materializer)
        try:
            yield
        finally:
            _current_materializer.reset(token)


def _write_and_read(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    # Shuffle files are not needed after the write, but Spark would keep them until a garbage collection.
    spark = rows.sparkSession
    with settings(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the block so several sinks can reuse them. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
