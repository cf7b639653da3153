"""Step checkpoints that let an interrupted job resume where it left off."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from forecast_lake.formats import PARQUET, FileFormat
from forecast_lake.sinks.tables import SnapshotTable
from forecast_lake.workspace import tidily

log = logging.getLogger(__name__)


def log_step(step: str) -> None:
    """Log a finished step. This is the default ``on_step`` listener."""
    log.info("finished step %s", step)


class StepCheckpoints:
    """Checkpoints each step as a snapshot table under ``folder``.

    Committing a step's output also marks the step complete, so the two cannot get out of sync, and
    partial output from an interrupted job is never visible.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        on_step: Callable[[str], None] = log_step,
    ):
        self.spark = spark
        self.folder = folder
        self.on_step = on_step

    def once(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: str | None = None,
        file_format: FileFormat = PARQUET,
    ) -> SnapshotTable:
        """Return the step's checkpoint table, calling ``build`` only if no earlier run completed the step.

        Temporary tables written by ``build`` are removed once its output is committed.
        """
        path = f"{self.folder}/{name}"
        table = SnapshotTable.open(self.spark, path, file_format=file_format)
        if table is None or table.version() is None:
            with tidily(self.spark):
                df = build()
                table = SnapshotTable(
                    self.spark, path, df.schema, partition_by, file_format
                )
                table.replace(df)
            self.on_step(name)
        return table
