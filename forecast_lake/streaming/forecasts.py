"""Maintain tables derived from the forecast history, handling late, duplicate and out-of-order loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecast_lake.operators.history import INSTANT_KEY, ISSUE_ORDER, get_daily_issues
from forecast_lake.schemas import DATE, DOUBLE, INT, LONG, TEXT, columns, concat
from forecast_lake.sinks.tables import DailyTable
from forecast_lake.sources.lake import read_table
from forecast_lake.streaming.base import MicroBatch, StreamJob
from forecast_lake.streaming.parts import DayPartitioner
from forecast_lake.streaming.replay import replay
from forecast_lake.workspace import new_temp_path

_INSTANT = columns(city=TEXT, date=DATE, hour=TEXT)
_MEASURES = columns(
    temperature=DOUBLE, windspeed=DOUBLE, winddirection=INT, weathercode=INT
)

LATEST = concat(
    _INSTANT, columns(row_id=LONG, run_date=DATE, first_run_date=DATE), _MEASURES
)
ISSUES = concat(_INSTANT, columns(run_date=DATE, row_id=LONG, temperature=DOUBLE))
ALERTS = concat(
    _INSTANT,
    columns(
        run_date=DATE,
        temperature=DOUBLE,
        previous_run_date=DATE,
        previous_temperature=DOUBLE,
    ),
)


class CurrentForecast(StreamJob):
    """Upserts the latest forecast per city and forecast time. An older forecast never overwrites a newer one."""

    tables = ("forecast_history",)

    def __init__(
        self, spark: SparkSession, out: str, parts: DayPartitioner = DayPartitioner()
    ):
        super().__init__(spark, out)
        self.parts = parts
        self.forecasts = DailyTable(spark, f"{out}/forecasts", *parts.layout(LATEST))

    def source(self, inputs: MicroBatch) -> DataFrame:
        city_forecasts = inputs["forecast_history"].filter(F.col("city").isNotNull())
        return city_forecasts.withColumn("first_run_date", F.col("run_date")).select(
            *LATEST.names
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        partitions = self.parts.touched(batch, "date")
        merged = (
            batch.unionByName(self.forecasts.read(partitions).drop(self.parts.column))
            .groupBy(*INSTANT_KEY)
            .agg(
                F.max_by(
                    F.struct(*ISSUE_ORDER, *_MEASURES.names), F.struct(*ISSUE_ORDER)
                ).alias("latest"),
                F.min("first_run_date").alias("first_run_date"),
            )
        )
        self.forecasts.replace_days(
            partitions,
            self.parts.label(merged.select("*", "latest.*"), "date"),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.forecasts.read().drop(self.parts.column)


class RevisionAlerts(StreamJob):
    """Maintains an alert for each forecast revision that changes the temperature by ``degrees`` or more.

    Alerts are recomputed for every affected partition, so a late-arriving forecast can also retract alerts.
    """

    tables = ("forecast_history",)

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        degrees: float = 3,
        parts: DayPartitioner = DayPartitioner(),
    ):
        super().__init__(spark, out)
        self.degrees = degrees
        self.parts = parts
        self.issues = DailyTable(spark, f"{out}/issues", *parts.layout(ISSUES))
        self.alerts = DailyTable(spark, f"{out}/alerts", *parts.layout(ALERTS))

    def source(self, inputs: MicroBatch) -> DataFrame:
        history = inputs["forecast_history"]
        return history.filter("city IS NOT NULL AND temperature IS NOT NULL").select(
            *ISSUES.names
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        partitions = self.parts.touched(batch, "date")
        issues = get_daily_issues(
            batch.unionByName(self.issues.read(partitions).drop(self.parts.column)),
            "temperature",
        )
        self.issues.replace_days(partitions, self.parts.label(issues, "date"), batch_id)

        issue_window = Window.partitionBy(*INSTANT_KEY).orderBy("run_date")
        lag_columns = {
            f"previous_{name}": F.lag(name).over(issue_window)
            for name in ("run_date", "temperature")
        }
        meets_threshold = (
            F.expr("round(abs(temperature - previous_temperature), 2)") >= self.degrees
        )
        self.alerts.replace_days(
            partitions,
            self.issues.read(partitions)
            .withColumns(lag_columns)
            .filter(meets_threshold),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop(self.parts.column)


def stream_current_forecast(
    spark: SparkSession, lake: str, out: str | None = None
) -> DataFrame:
    """Stream the history into a table of the latest forecast per city and forecast time.

    ``first_run_date`` is the earliest run date for that key. The result is independent of arrival order.
    """
    job = CurrentForecast(spark, out or new_temp_path(spark, "stream"))
    history = read_table(spark, lake, "forecast_history")
    return replay(
        job,
        forecast_history=history.select(*INSTANT_KEY, *ISSUE_ORDER, *_MEASURES.names),
    )


def stream_revision_alerts(
    spark: SparkSession, lake: str, out: str | None = None
) -> DataFrame:
    """Stream the history into a table of temperature revisions of three degrees or more.

    Per city and forecast time, each run date's latest temperature is compared with the previous available run date's.
    """
    job = RevisionAlerts(spark, out or new_temp_path(spark, "stream"))
    return replay(
        job,
        forecast_history=read_table(spark, lake, "forecast_history").select(
            *ISSUES.names
        ),
    )
