"""Deduplicate responses across micro-batches, no matter how late a duplicate arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecast_lake.operators.rows import collect_distinct_dates
from forecast_lake.schemas import DATE, INT, LONG, TIMESTAMP, columns
from forecast_lake.sinks.tables import DailyLog

SEEN_RESPONSES = columns(
    response_id=LONG, run_date=DATE, fetched_at=TIMESTAMP, status=INT
)


class SeenResponses:
    """A log of the responses that a job has already seen, excluding their bodies."""

    def __init__(self, spark: SparkSession, path: str):
        self._log = DailyLog(spark, path, SEEN_RESPONSES, "run_date")

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Log and return the responses first seen in micro-batch ``batch_id``. A retry returns the same rows."""
        # Duplicates share a run_date, so only this batch's dates need to be read from the log.
        run_dates = collect_distinct_dates(batch, "run_date")
        deduped_df = batch.select(*SEEN_RESPONSES.names).dropDuplicates(["response_id"])
        return self._log.append(
            run_dates,
            deduped_df.join(self._log.read(run_dates), "response_id", "left_anti"),
            batch_id,
        )
