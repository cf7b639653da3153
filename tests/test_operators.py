"""Test the general-purpose operators for correctness and data skew handling."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from forecast_lake.operators import joins
from forecast_lake.operators.numbering import get_next_id, add_sequential_ids
from forecast_lake.operators.rows import get_latest_per_key, repeat_rows, union_by_name
from forecast_lake.operators.timelines import join_next_event, trailing_counts
from forecast_lake.workspace import materialize
from tests.support.compare import assert_rows_equal
from tests.support.plans import plan_of

MIDNIGHT = dt.datetime(2024, 3, 10)


def largest_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def random_times(rng, count):
    return [
        MIDNIGHT + dt.timedelta(seconds=rng.randrange(-600, 600) / 4)
        for _ in range(count)
    ]


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    rows = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, "earlier"),
        ("a", 2, 2, None),
        (None, 1, 1, "nameless"),
    ]
    df = spark.createDataFrame(rows, ["key", "day", "id", "value"])
    assert_rows_equal(get_latest_per_key(df, ["key"], ["day", "id"]), rows[2:])


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    counts = [("once", 1), ("limit", 100), ("beyond", 101), ("hot", 1_000_003)]
    repeated_df = repeat_rows(
        spark.createDataFrame([*counts, ("never", 0)], ["name", "times"]), "times"
    )
    assert_rows_equal(repeated_df.groupBy("name").count(), counts)
    assert (
        largest_partition_fraction(repeated_df)
        < 1.2 / spark.sparkContext.defaultParallelism
    )


def test_union_fills_missing_columns_with_nulls(spark):
    dfs = [spark.sql("SELECT 1 AS a, 2 AS b"), spark.sql("SELECT 3 AS b, 4 AS c")]
    assert_rows_equal(union_by_name(dfs), [(1, 2, None), (None, 3, 4)])


def test_salted_join_distributes_hot_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(100_000).selectExpr("IF(id < 1000, id, 0) AS key", "id AS name")
    joined_df = joins.salted_join(
        df, df.groupBy("key").count(), ["key"], spread_by="name"
    )
    assert_rows_equal(
        joined_df.groupBy("count").agg(F.count("name")), [(1, 999), (99_001, 99_001)]
    )
    assert largest_partition_fraction(joined_df) < 0.2


def test_skew_join_salts_only_hot_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(100_000).selectExpr(
        "IF(id < 1000, nullif(id, 5), 0) AS key", "id AS _salt"
    )
    joined_df = joins.skew_join(
        df,
        spark.range(500).selectExpr("id AS key", "true AS found"),
        ["key"],
        "_salt",
        "left",
    )
    assert joined_df.columns == ["key", "_salt", "found"]
    assert_rows_equal(joined_df.groupBy("found").count(), [(True, 99_499), (None, 501)])
    assert largest_partition_fraction(joined_df) < 0.4


def test_sequential_ids_are_consecutive_and_stable(spark):
    df = add_sequential_ids(
        spark.range(0, 1000, numPartitions=7).filter("id % 3 = 0 OR id > 800"),
        "number",
        first=10,
    )
    assert sorted(row["number"] for row in df.collect()) == list(
        range(10, 10 + df.count())
    )
    assert_rows_equal(df.repartition(3), map(tuple, df.collect()))
    assert (get_next_id(df, "number"), get_next_id(df.limit(0), "number")) == (
        10 + df.count(),
        0,
    )


def test_only_small_tables_are_broadcast(spark, monkeypatch):
    df = spark.range(100)
    keys_df = materialize(spark.range(10, 31, 10), "test")
    assert "BroadcastHashJoin" in plan_of(
        df.join(joins.broadcast_if_small(keys_df), "id")
    )
    assert joins.prefilter_by_keys(df, keys_df, ["id"]).count() == 3
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 2)
    assert "Broadcast" not in plan_of(df.join(joins.broadcast_if_small(keys_df), "id"))
    assert joins.prefilter_by_keys(df, keys_df, ["id"]).count() == 3
    assert (
        joins.prefilter_by_keys(
            df, spark.range(50).selectExpr("id % 2 * 30 AS id"), ["id"]
        ).count()
        == 2
    )


def test_trailing_counts_across_midnight(spark):
    events = [
        (key, time) for key in "ab" for time in random_times(random.Random(key), 400)
    ]
    expected = [
        (
            key,
            time,
            sum(
                k == key and time - dt.timedelta(seconds=60) < t <= time
                for k, t in events
            ),
        )
        for key, time in set(events)
    ]
    df = spark.createDataFrame(events, "key string, time timestamp_ntz")
    assert_rows_equal(trailing_counts(df, "key", "time", 60), expected)


@pytest.mark.parametrize("count", [15, 900])
def test_join_next_event_with_sparse_and_dense_events(spark, count):
    rng = random.Random(count)
    rows = [(key, time) for key in "ab" for time in random_times(rng, 300)]
    events = [("a", time, rng.randrange(1000)) for time in random_times(rng, count)]
    expected = []
    for key, time in rows:
        events_in_window = [
            (t, n)
            for k, t, n in events
            if k == key and time <= t <= time + dt.timedelta(seconds=10)
        ]
        expected.append((key, time, min(events_in_window, default=(None, None))[1]))
    joined_df = join_next_event(
        spark.createDataFrame(rows, "key string, at timestamp_ntz"),
        spark.createDataFrame(events, "key string, at timestamp_ntz, id int"),
        ["key"],
        within_seconds=10,
    )
    assert_rows_equal(joined_df.select("key", "at", "next.id"), expected)
