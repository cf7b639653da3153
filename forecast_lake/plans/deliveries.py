"""Idempotent file loading: each run is loaded at most once, even with duplicate deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecast_lake.operators.joins import broadcast_if_small, salted_join
from forecast_lake.operators.records import filter_valid_records, count_records_per_file
from forecast_lake.plans.load import CONTINENT_FILES, FileLayout
from forecast_lake.schemas import LONG, TEXT, columns
from forecast_lake.sinks.tables import AppendTable, resolve_batch_name
from forecast_lake.workspace import materialize, new_temp_path

LEDGER = columns(file_id=LONG, run_id=LONG, action=TEXT, rows_added=LONG)


class DeliveryLoader:
    """Loads delivered files into a target table and records each file's outcome in a ledger.

    ``offer`` writes the ledger entries and then the rows under the same batch name. Entries become
    visible only once the target has that batch, so the target's commit publishes both atomically.
    Calls to ``offer`` must not run concurrently.
    """

    def __init__(self, spark: SparkSession, folder: str, layout: FileLayout):
        self.layout = layout
        self.target = AppendTable(spark, f"{folder}/forecasts", layout.schema)
        self._ledger = AppendTable(spark, f"{folder}/ledger", LEDGER)

    def ledger(self) -> DataFrame:
        """Return each file's outcome: ``committed``, ``rolled_back``, ``empty`` or ``skipped`` (run already loaded)."""
        return self._ledger.read(self.target.batches())

    def offer(self, files: DataFrame) -> None:
        """Commit the first valid, non-empty file by ``file_id`` for each run that is not yet loaded."""
        ledger = self.ledger()
        new_files = files.join(ledger, "file_id", "left_anti")
        if new_files.isEmpty():
            return
        records = materialize(self.layout.records(new_files), "deliveries")
        batch = resolve_batch_name(None)
        self._ledger.append(
            _build_ledger_entries(count_records_per_file(records, "run_id"), ledger),
            batch,
        )
        committed_files = self._ledger.read([batch]).filter(
            F.col("action") == "committed"
        )
        rows = filter_valid_records(records).join(
            broadcast_if_small(committed_files), "file_id", "left_semi"
        )
        self.target.append(rows, batch)


def _build_ledger_entries(record_counts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Build the ledger entries for newly delivered files."""
    committed_runs = ledger.filter(F.col("action") == "committed").select(
        "run_id", F.lit(True).alias("done")
    )
    first_valid_file_id = F.expr(
        "min(file_id) FILTER (WHERE records_read > 0 AND records_bad = 0) AS winner"
    )
    runs = (
        record_counts.groupBy("run_id")
        .agg(first_valid_file_id)
        .join(committed_runs, "run_id", "left")
    )
    action_expr = """CASE WHEN done OR file_id > winner THEN 'skipped'
                     WHEN file_id = winner THEN 'committed'
                     WHEN records_read = 0 THEN 'empty'
                     ELSE 'rolled_back' END"""
    return (
        salted_join(record_counts, runs, ["run_id"], spread_by="file_id")
        .withColumn("action", F.expr(action_expr))
        .withColumn("rows_added", F.expr("IF(action = 'committed', records_read, 0)"))
    )


def load_batches_once(
    spark: SparkSession, lake: str, out: str | None = None
) -> DataFrame:
    """Deliver all nine-column files twice to simulate a sender retry, and return the ledger.

    The first valid, non-empty file of each run is committed. Earlier files are marked ``empty`` or ``rolled_back``,
    and later ones ``skipped``.
    """
    loader = DeliveryLoader(
        spark, out or new_temp_path(spark, "deliveries"), CONTINENT_FILES
    )
    files = CONTINENT_FILES.files(spark, lake)
    loader.offer(files)
    loader.offer(files)
    return loader.ledger()
