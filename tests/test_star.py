"""Tests that the star schema stores deduplicated history with stable surrogate keys."""

from contextlib import suppress

import pytest

from forecast_lake.operators import joins
from forecast_lake.plans.recovery import SimulatedCrash
from forecast_lake.plans.star import CONDITION, PLACE, StarSchema, publish_star_schema
from forecast_lake.sinks.commits import CommitLog
from forecast_lake.sources.lake import read_table
from tests.support.compare import assert_rows_equal, collect_rows


@pytest.mark.parametrize(
    "broadcast_bytes",
    [joins.MAX_BROADCAST_BYTES, 0],
    ids=["small dimensions", "large ones"],
)
def test_joined_facts_match_history_and_surrogate_keys_are_unique(
    spark, lake, out, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    joined_df = publish_star_schema(spark, lake.path, out)
    star = StarSchema(spark, out)
    assert_rows_equal(
        joined_df.drop("place_key", "condition_key"),
        lake.sql("SELECT DISTINCT * FROM forecast_history"),
    )
    rows = collect_rows(joined_df)
    for dimension, columns in ((star.places, PLACE), (star.conditions, CONDITION)):
        dim_rows = {
            (row[dimension.key], *(row[column] for column in columns)) for row in rows
        }
        assert (
            len(dim_rows)
            == len({row[0] for row in dim_rows} - {None})
            == len({row[1:] for row in dim_rows})
        )
        assert_rows_equal(dimension.table.read(), dim_rows)


def test_late_data_and_crashes_preserve_existing_rows_and_referential_integrity(
    spark, awkward, out, monkeypatch
):
    star = StarSchema(spark, out)
    history_df = read_table(spark, awkward.path, "forecast_history")
    original_put = CommitLog.put
    star.load(history_df.filter("row_id % 9 = 0 AND weathercode = 800"))
    initial_rows = collect_rows(star.joined())

    def commit_then_crash(*args):
        original_put(*args)
        raise SimulatedCrash

    monkeypatch.setattr(CommitLog, "put", commit_then_crash)
    for _ in range(3):
        with suppress(SimulatedCrash):
            star.load(history_df)
        assert star.joined().count() == star.facts.read().count()
    star.load(history_df)
    rows_by_id = {row["row_id"]: row for row in collect_rows(star.joined())}
    assert initial_rows and all(
        rows_by_id[row["row_id"]] == row for row in initial_rows
    )
    assert star.facts.read().count() == len(
        {row["row_id"] for row in awkward["forecast_history"]}
    )
