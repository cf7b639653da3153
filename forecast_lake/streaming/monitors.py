"""Monitor the forecast service as its responses are ingested."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecast_lake.functions.times import (
    SECONDS_PER_HOUR,
    seconds_to_interval,
    start_of_hour,
)
from forecast_lake.operators.answers import REQUEST_KEY
from forecast_lake.operators.pages import explode_cities, parse_city_pages
from forecast_lake.operators.payloads import has_readable_status
from forecast_lake.operators.rows import collect_distinct_dates
from forecast_lake.operators.timelines import join_next_event
from forecast_lake.schemas import DATE, INT, LONG, TEXT, TIMESTAMP, columns
from forecast_lake.sinks.tables import DailyLog, DailyTable
from forecast_lake.sources.lake import read_table
from forecast_lake.streaming.base import MicroBatch, StreamJob
from forecast_lake.streaming.parts import DayPartitioner
from forecast_lake.streaming.replay import replay
from forecast_lake.streaming.seen import SEEN_RESPONSES, SeenResponses
from forecast_lake.workspace import cached, new_temp_path

# Every status matches exactly one of these conditions.
OUTCOMES = {
    "answered": "status < 400",
    "not_found": "status = 404",
    "throttled": "status = 429",
    "transport": "status IS NULL",
    "other_errors": "status >= 400 AND status NOT IN (404, 429)",
}
HOURLY_OUTCOMES = columns(
    day=DATE, window_start=TIMESTAMP, **dict.fromkeys(OUTCOMES, LONG)
)

RESPONSE_WINDOW_SECONDS = SECONDS_PER_HOUR
EVENTS = columns(
    day=DATE,
    run_id=LONG,
    city=TEXT,
    at=TIMESTAMP,
    page_id=LONG,
    pos=INT,
    response_id=LONG,
)
MATCHES = columns(
    day=DATE,
    page_id=LONG,
    pos=INT,
    run_id=LONG,
    city=TEXT,
    response_id=LONG,
    answered_at=TIMESTAMP,
)


class RequestHealthMonitor(StreamJob):
    """Maintains hourly counts of forecast request outcomes, updating past hours when late data arrives."""

    tables = ("forecast_responses",)

    def __init__(self, spark: SparkSession, out: str):
        super().__init__(spark, out)
        self.seen = SeenResponses(spark, f"{out}/seen")
        self.hours = DailyTable(spark, f"{out}/hours", HOURLY_OUTCOMES, "day")

    def source(self, inputs: MicroBatch) -> DataFrame:
        return inputs["forecast_responses"].select(*SEEN_RESPONSES.names)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_outcomes = self.seen.add(batch, batch_id).select(
            F.to_date("fetched_at").alias("day"),
            start_of_hour("fetched_at").alias("window_start"),
            *(
                F.expr(f"IF({condition}, 1L, 0L) AS {name}")
                for name, condition in OUTCOMES.items()
            ),
        )
        days = collect_distinct_dates(new_outcomes, "day")
        by_hour = new_outcomes.unionByName(self.hours.read(days)).groupBy(
            "day", "window_start"
        )
        self.hours.replace_days(
            days, by_hour.agg(*(F.sum(name).alias(name) for name in OUTCOMES)), batch_id
        )

    def result(self) -> DataFrame:
        hourly_counts = self.hours.read().selectExpr(
            "window_start", f"{' + '.join(OUTCOMES)} AS requests", *OUTCOMES
        )
        return hourly_counts.withColumn(
            "failure_rate", F.expr("(requests - answered) / requests")
        )


class ListingResponseMatcher(StreamJob):
    """Matches each city on an incoming page to its first response within the next hour.

    Either side of the join may arrive first. Both are appended to an event log, from which the matches
    are recomputed for every partition that a micro-batch can affect.
    """

    tables = ("city_pages", "forecast_responses")

    def __init__(
        self, spark: SparkSession, out: str, parts: DayPartitioner = DayPartitioner()
    ):
        super().__init__(spark, out)
        self.parts = parts
        self.events = DailyLog(spark, f"{out}/events", *parts.layout(EVENTS))
        self.matches = DailyTable(spark, f"{out}/matches", *parts.layout(MATCHES))

    def source(self, inputs: MicroBatch) -> DataFrame:
        listings = explode_cities(parse_city_pages(inputs["city_pages"]))
        responses = inputs["forecast_responses"].filter(has_readable_status())
        events = listings.unionByName(responses, allowMissingColumns=True)
        return events.withColumns(
            {"at": F.col("fetched_at"), "day": F.to_date("fetched_at")}
        ).select(*EVENTS.names)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # A response shortly after midnight may match a page from the previous day.
        date_columns = F.col("day"), F.to_date(
            F.col("at") - seconds_to_interval(RESPONSE_WINDOW_SECONDS)
        )
        with cached(batch):
            batch_events = self.parts.label(batch.distinct(), "day")
            new_events = self.events.append(
                self.parts.touched(batch, "day"), batch_events, batch_id
            )
        partitions = self.parts.touched(new_events, *date_columns)

        listings = (
            self.events.read(partitions)
            .filter(F.col("page_id").isNotNull())
            .drop("response_id")
        )
        responses = (
            self.events.read(
                self.parts.touched(new_events, *date_columns, F.date_add("day", 1))
            )
            .filter(F.col("response_id").isNotNull())
            .groupBy(*REQUEST_KEY, "at")
            .agg(F.min("response_id").alias("response_id"))
        )
        joined = join_next_event(
            listings, responses, REQUEST_KEY, RESPONSE_WINDOW_SECONDS
        )
        matches = joined.selectExpr("*", "next.response_id", "next.at AS answered_at")
        self.matches.replace_days(partitions, matches, batch_id)

    def result(self) -> DataFrame:
        return self.matches.read().drop("day", self.parts.column)


def stream_request_health(
    spark: SparkSession, lake: str, out: str | None = None
) -> DataFrame:
    """Stream the lake's responses into a table of hourly request and failure counts.

    The five outcome counts sum to ``requests``, and ``failure_rate`` is the fraction not counted as ``answered``.
    """
    job = RequestHealthMonitor(spark, out or new_temp_path(spark, "stream"))
    return replay(
        job,
        forecast_responses=read_table(spark, lake, "forecast_responses").drop("body"),
    )


def stream_listing_answers(
    spark: SparkSession, lake: str, out: str | None = None
) -> DataFrame:
    """Stream the lake's city pages and responses to identify cities with no response within an hour.

    Returns one row per city per page fetch attempt, with the first successful response for the same run and
    city name within that hour, or nulls if there is none.
    """
    return replay(
        ListingResponseMatcher(spark, out or new_temp_path(spark, "stream")),
        city_pages=read_table(spark, lake, "city_pages"),
        forecast_responses=read_table(spark, lake, "forecast_responses").drop("body"),
    )
