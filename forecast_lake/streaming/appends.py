"""Append to the forecast tables as responses and staged files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecast_lake import schemas
from forecast_lake.operators.answers import deduplicate_responses
from forecast_lake.operators.continents import join_continent_by_code
from forecast_lake.operators.joins import broadcast_if_small
from forecast_lake.operators.partitions import repartition_if_small
from forecast_lake.operators.payload_shapes import NARROW
from forecast_lake.operators.payloads import (
    is_accepted,
    explode_narrow_with_rejects,
    validate_responses,
)
from forecast_lake.plans.load import WIDE_FILES
from forecast_lake.schemas import INT, LONG, TEXT
from forecast_lake.sinks.commits import write_apart
from forecast_lake.sinks.loading import load_records
from forecast_lake.sinks.tables import AppendTable
from forecast_lake.sources.lake import read_staged, read_table
from forecast_lake.streaming.base import MicroBatch, StreamJob
from forecast_lake.streaming.replay import replay
from forecast_lake.streaming.seen import SeenResponses
from forecast_lake.workspace import new_temp_path


class ResponseAppender(StreamJob):
    """Appends each response's nine-column forecasts exactly once and quarantines rejected responses."""

    tables = ("forecast_responses",)

    def __init__(self, spark: SparkSession, out: str, by_code: DataFrame):
        super().__init__(spark, out)
        self.by_code = by_code
        self.seen = SeenResponses(spark, f"{out}/seen")
        self.forecasts = AppendTable(
            spark,
            f"{out}/forecasts",
            schemas.concat(
                schemas.columns(response_id=LONG, pos=INT), schemas.CONTINENT_FORECAST
            ),
        )
        self.quarantine = AppendTable(
            spark,
            f"{out}/quarantine",
            schemas.concat(schemas.FORECAST_RESPONSES, schemas.columns(verdict=TEXT)),
        )

    def source(self, inputs: MicroBatch) -> DataFrame:
        return inputs["forecast_responses"]

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch_name = str(batch_id)
        if self.forecasts.has_batch(batch_name):
            return
        # Read and parse bodies once, within their partition. Only rejected responses keep their body downstream.
        parsed = validate_responses(repartition_if_small(batch), NARROW)
        parsed = deduplicate_responses(
            parsed.withColumn("body", F.when(~is_accepted(), F.col("body")))
        )
        new_responses = parsed.join(
            broadcast_if_small(self.seen.add(batch, batch_id)),
            "response_id",
            "left_semi",
        )
        enriched = join_continent_by_code(
            explode_narrow_with_rejects(new_responses), self.by_code
        )
        output_columns = dict.fromkeys(
            [*self.forecasts.schema.names, *self.quarantine.schema.names]
        )
        flagged = enriched.select(*output_columns, is_accepted().alias("accepted"))
        with write_apart(
            flagged, self.forecasts.folder, "accepted", ("false", "true")
        ) as (rejected, accepted):
            self.quarantine.adopt(rejected, batch_name)
            self.forecasts.adopt(accepted, batch_name)

    def result(self) -> DataFrame:
        return self.forecasts.read()


class StagedFileLoader(StreamJob):
    """Loads each 28-column file as it arrives in the staging area and quarantines invalid records."""

    tables = ("staged_files",)

    def __init__(self, spark: SparkSession, out: str):
        super().__init__(spark, out)
        schema = schemas.concat(
            schemas.columns(file_id=LONG, record_no=LONG), WIDE_FILES.schema
        )
        self.forecasts = AppendTable(spark, f"{out}/forecasts", schema)

    def source(self, inputs: MicroBatch) -> DataFrame:
        return (
            inputs["staged_files"]
            .filter(F.col("layout") == WIDE_FILES.name)
            .select("file_id", "content")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        records = WIDE_FILES.records(batch)
        load_records(
            records,
            self.forecasts,
            f"{self.out}/quarantine",
            WIDE_FILES.on_error,
            str(batch_id),
        )

    def result(self) -> DataFrame:
        return self.forecasts.read()


def stream_incremental_append(
    spark: SparkSession, lake: str, out: str | None = None
) -> DataFrame:
    """Stream the lake's responses into the nine-column table, processing each response exactly once.

    Distinct attempts are kept and duplicates are dropped. Returns the final table, with one row per response,
    forecast entry and matching continent lookup row.
    """
    by_code = read_table(spark, lake, "continent_by_code")
    job = ResponseAppender(spark, out or new_temp_path(spark, "stream"), by_code)
    return replay(job, forecast_responses=read_table(spark, lake, "forecast_responses"))


def stream_staged_load(
    spark: SparkSession, lake: str, out: str | None = None
) -> DataFrame:
    """Stream the lake's 28-column files into the wide table, loading each file exactly once.

    Returns the final table, in which each row keeps its ``file_id`` and ``record_no``.
    """
    job = StagedFileLoader(spark, out or new_temp_path(spark, "stream"))
    return replay(job, staged_files=read_staged(spark, lake, WIDE_FILES.name))
