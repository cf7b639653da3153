"""Release a run for merging once the files for all its continent branches have arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecast_lake.functions.csv_text import split_records
from forecast_lake.operators.continents import ROUTES
from forecast_lake.operators.joins import prefilter_by_keys
from forecast_lake.operators.rows import collect_distinct_dates, get_top_n_per_key
from forecast_lake.schemas import DATE, LONG, RUN, TEXT, TIMESTAMP, columns
from forecast_lake.sinks.tables import DailyLog
from forecast_lake.sources.lake import read_staged
from forecast_lake.streaming.base import MicroBatch, StreamJob
from forecast_lake.streaming.replay import replay
from forecast_lake.workspace import new_temp_path

DELIVERIES = columns(
    run_id=LONG,
    run_date=DATE,
    file_name=TEXT,
    file_id=LONG,
    landed_at=TIMESTAMP,
    records=LONG,
)


class BranchBarrier(StreamJob):
    """Logs every continent file and appends each completed run to the ``released`` table exactly once."""

    tables = ("staged_files",)

    def __init__(self, spark: SparkSession, out: str):
        super().__init__(spark, out)
        self.deliveries = DailyLog(spark, f"{out}/deliveries", DELIVERIES, "run_date")
        self.released = DailyLog(spark, f"{out}/released", RUN, "run_date")

    def source(self, inputs: MicroBatch) -> DataFrame:
        files = inputs["staged_files"].filter(F.col("layout") == "branch28")
        record_count = F.greatest(F.size(split_records("content")) - 1, F.lit(0)).cast(
            "bigint"
        )
        return files.withColumn("records", record_count).select(*DELIVERIES.names)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        run_dates = collect_distinct_dates(batch, "run_date")
        new_deliveries = self.deliveries.append(run_dates, batch, batch_id)
        completed_runs = (
            prefilter_by_keys(
                self.deliveries.read(run_dates), new_deliveries, ["run_id"]
            )
            .groupBy(*RUN.names)
            .agg(F.count_distinct("file_name").alias("branches"))
            .filter(F.col("branches") >= len(ROUTES))
        )
        self.released.append(
            run_dates,
            completed_runs.join(self.released.read(run_dates), "run_id", "left_anti"),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return the progress of each run. ``records`` counts only the latest version of each file."""
        branches = (
            self.deliveries.read()
            .groupBy("run_id", "file_name")
            .agg(
                F.count("*").alias("deliveries"),
                F.min("landed_at").alias("arrived_at"),
                F.max_by("records", "file_id").alias("records"),
            )
        )
        totals = branches.groupBy("run_id").agg(
            F.count("*").cast("int").alias("branches"),
            F.sum("deliveries").alias("deliveries"),
            F.sum("records").alias("records"),
        )
        completions = (
            get_top_n_per_key(branches, ["run_id"], ["arrived_at"], len(ROUTES))
            .filter(F.col("position") == len(ROUTES))
            .select("run_id", F.col("arrived_at").alias("completed_at"))
        )
        return totals.join(completions, "run_id", "left").selectExpr(
            "run_id",
            "branches",
            "deliveries",
            "completed_at IS NOT NULL AS complete",
            "completed_at",
            "records",
        )


def stream_branch_barrier(
    spark: SparkSession, lake: str, out: str | None = None
) -> DataFrame:
    """Stream the lake's continent files and report whether and when each run received all six.

    A file's arrival time is that of its first version, and ``completed_at`` is the sixth file's arrival time.
    """
    job = BranchBarrier(spark, out or new_temp_path(spark, "stream"))
    return replay(job, staged_files=read_staged(spark, lake, "branch28"))
