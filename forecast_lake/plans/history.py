"""The forecast history and its daily summary, maintained incrementally so load cost scales with new data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecast_lake import schemas
from forecast_lake.functions.searches import find_first_missing
from forecast_lake.reports.summaries import summarise_days
from forecast_lake.sinks.slices import PartitionedSnapshotTable
from forecast_lake.sinks.tables import AppendTable, resolve_batch_name


class ForecastHistory:
    """``<out>/forecast_history.parquet``, which makes ``out`` a lake for reports and models, and ``<out>/summary``.

    Each commit notes the next free row id and the dates that it forecasts, and has its run ids in a small
    table of their own. So no question that a load asks needs a scan of the history.
    """

    def __init__(self, spark: SparkSession, out: str):
        self.table = AppendTable(
            spark, f"{out}/forecast_history.parquet", schemas.FORECAST_HISTORY
        )
        self.summary = PartitionedSnapshotTable(
            spark, f"{out}/summary", summarise_days(self.table.read([])).schema, "date"
        )
        self._runs = AppendTable(
            spark, f"{out}/runs", schemas.columns(run_id=schemas.LONG)
        )

    def runs(self) -> DataFrame:
        """Return the ``run_id`` of every committed run."""
        return self._runs.read(self.table.batches())

    def next_row_id(self) -> int:
        """Return the highest stored row id plus one, or 0 if the table is empty."""
        next_version = self.table.log.end()
        return (
            self.table.log.notes(next_version - 1)["next_row_id"] if next_version else 0
        )

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        """Append rows in one commit. Run ids are written first but become visible only once the rows commit."""
        batch = resolve_batch_name(batch)
        max_row_id, dates = df.agg(
            F.max("row_id"), F.collect_set(F.col("date").cast("string"))
        ).first()
        self._runs.append(df.select("run_id").distinct(), batch)
        next_row_id = (
            self.next_row_id()
            if max_row_id is None
            else max(self.next_row_id(), max_row_id + 1)
        )
        self.table.append(
            df, batch, notes={"next_row_id": next_row_id, "dates": sorted(dates)}
        )

    def refresh_summary(self) -> None:
        """Recompute the summary for dates changed since the last refresh, reading only commits that contain them."""
        log, folder = self.table.log, self.summary.folder
        pending = range(
            find_first_missing(lambda version: folder.exists(f"_covers/{version}")),
            log.end(),
        )
        if dates := {
            date for version in pending for date in log.notes(version)["dates"]
        }:
            commits = (
                version
                for version in range(pending.stop)
                if not dates.isdisjoint(log.notes(version)["dates"])
            )
            rows = self.table.read_commits(commits).filter(
                F.col("date").isin(*map(dt.date.fromisoformat, dates))
            )
            self.summary.replace(dates, summarise_days(rows).hint("rebalance", "date"))
        for version in pending:
            folder.make(f"_covers/{version}")
