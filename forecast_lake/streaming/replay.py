"""Replay stored tables through a streaming job, for a backfill or to test restarts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecast_lake.sinks.commits import write_apart
from forecast_lake.sinks.folders import Folder
from forecast_lake.sources.lake import LandedTable
from forecast_lake.streaming.base import StreamJob

NUM_DELIVERIES = 3


def replay(job: StreamJob, **tables: DataFrame) -> DataFrame:
    """Split ``tables`` into several deliveries, stream them through the job, and return its result.

    Rows are assigned at random, so they arrive out of order and duplicates can span deliveries. Each delivery is
    one commit and one micro-batch. The job is stopped after the first, restarted from its checkpoint for the
    rest, and restarted once more with no new data. Rerunning an interrupted replay resumes it.
    """
    folder = Folder(job.spark, f"{job.out}/replay")
    if not folder.exists("landing"):
        # A retry may split the rows differently, so write the landing marker only after all deliveries exist.
        name = f"landing-{uuid.uuid4().hex}"
        for table, df in tables.items():
            _write_random_deliveries(
                df, LandedTable.of(job.spark, folder.locate(name), table, df.schema)
            )
        folder.write_text("landing", name)
    landing_path = folder.locate(folder.read_text("landing"))
    for num_delivered in (1, NUM_DELIVERIES, NUM_DELIVERIES):
        job.catch_up(landing_path, per_batch=1, before_commit=num_delivered)
    return job.result()


def _write_random_deliveries(df: DataFrame, table: LandedTable) -> None:
    assigned_df = df.withColumn("delivery", F.floor(F.rand(seed=0) * NUM_DELIVERIES))
    with write_apart(
        assigned_df, table.folder, "delivery", range(NUM_DELIVERIES)
    ) as deliveries:
        for delivery in deliveries:
            table.adopt(delivery)
