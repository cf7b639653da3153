"""Event-time operators that avoid sorting all rows of a key in a single task.

Both use a two-level window: events are sorted only within one-second buckets, and state is carried
across buckets using a one-row aggregate per second.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecast_lake.functions.times import (
    second_of_day,
    seconds_to_interval,
    start_of_day,
)


def trailing_counts(
    events: DataFrame, key: str, time_col: str, window_seconds: int
) -> DataFrame:
    """Count the events in the sliding window ending at each distinct ``key`` and ``time_col``, as ``trailing``.

    The window excludes its start, includes its end, and must be shorter than a day. Each event contributes
    +1 when it occurs and -1 when it leaves the window, so the count is a running sum. A window that
    crosses midnight adds another +1 at the start of the next day, so days can be computed independently.
    """
    start = F.col(time_col)
    end = F.col(time_col) + seconds_to_interval(window_seconds)

    def make_delta(timestamp, delta: int, is_event: bool = False):
        return F.struct(
            timestamp.alias("at"),
            F.lit(delta).alias("change"),
            F.lit(is_event).alias("is_event"),
        )

    carryover = F.when(start_of_day(end) > start, make_delta(start_of_day(end), 1))
    deltas = (
        events.select(
            key,
            F.inline(
                F.array(
                    make_delta(start, 1, is_event=True), make_delta(end, -1), carryover
                )
            ),
        )
        .filter(F.col("at").isNotNull())
        .groupBy(key, "at")
        .agg(F.sum("change").alias("change"), F.max("is_event").alias("is_event"))
        .withColumns({"day": F.to_date("at"), "second": second_of_day("at")})
    )
    earlier_seconds = (
        Window.partitionBy(key, "day")
        .orderBy("second")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offsets = (
        deltas.groupBy(key, "day", "second")
        .agg(F.sum("change").alias("change"), F.max("is_event").alias("has_events"))
        .withColumn("change", F.sum("change").over(earlier_seconds))
        .filter("has_events")
    )
    # Offset rows have a null timestamp, so they sort first within their one-second bucket.
    bucket_window = (
        Window.partitionBy(key, "day", "second")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        deltas.unionByName(bucket_offsets, allowMissingColumns=True)
        .withColumn("trailing", F.sum("change").over(bucket_window))
        .filter("is_event")
        .select(key, F.col("at").alias(time_col), "trailing")
    )


def join_next_event(
    rows: DataFrame, events: DataFrame, keys: Sequence[str], within_seconds: int
) -> DataFrame:
    """Forward as-of join each row to the first event with the same key, 0 to ``within_seconds`` seconds later.

    Both inputs use ``at`` as their timestamp. The added ``next`` column is a struct of the event's ``at`` and its
    other columns, which break ties, or null if there is no match. No row-event pairs are ever generated.
    """
    value_cols = [name for name in events.columns if name not in (*keys, "at")]
    timeline = (
        rows.withColumn("is_row", F.lit(True))
        .unionByName(
            events.select(*keys, "at", F.struct("at", *value_cols).alias("next")),
            allowMissingColumns=True,
        )
        .withColumn(
            "second", F.timestamp_add("SECOND", second_of_day("at"), start_of_day("at"))
        )
    )
    later_seconds = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("second"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lookahead_events = (
        timeline.groupBy(*keys, "second")
        .agg(F.min("next").alias("next"), F.max("is_row").alias("has_rows"))
        .withColumn("next", F.min("next").over(later_seconds))
        .filter("has_rows AND next IS NOT NULL")
        .select(*keys, "second", "next", "next.at")
    )
    bucket_window = (
        Window.partitionBy(*keys, "second")
        .orderBy(F.desc("at"), F.asc_nulls_first("is_row"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_within_tolerance = F.col("next.at") <= F.col("at") + seconds_to_interval(
        within_seconds
    )
    return (
        timeline.unionByName(lookahead_events, allowMissingColumns=True)
        .withColumn("next", F.min("next").over(bucket_window))
        .filter("is_row")
        .select(*rows.columns, F.when(is_within_tolerance, F.col("next")).alias("next"))
    )
