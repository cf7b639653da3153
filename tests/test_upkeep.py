"""Tests for the output of the table maintenance jobs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from forecast_lake.definitions import get_sql_definitions
from forecast_lake.formats import CSV
from forecast_lake.operators import partitions
from forecast_lake.operators import rows as row_operators
from forecast_lake.plans import dimensions, upkeep
from forecast_lake.sinks.tables import SnapshotTable
from forecast_lake.sources.lake import read_table
from tests.support.awkward import DAYS
from tests.support.compare import assert_rows_equal, collect_rows, read_snapshot
from tests.support.lakes import Lake
from tests.support.plans import plan_of


def test_recompaction_removes_no_rows(spark, awkward, out):
    compacted_df = upkeep.compact_history(spark, awkward.path, out)
    assert (
        upkeep.compact_rows(compacted_df).count()
        == compacted_df.count()
        < len(awkward["forecast_history"])
    )
    partition_dirs = {
        path.name for path in Path(out).glob("forecasts/version=0/date=*")
    }
    assert partition_dirs == {
        f"date={row['date']}" for row in awkward["forecast_history"]
    }


def test_compaction_with_data_loss_is_not_published(spark, awkward, out, monkeypatch):
    compact_rows = upkeep.compact_rows
    monkeypatch.setattr(
        upkeep,
        "compact_rows",
        lambda history_df: compact_rows(history_df.dropna(subset="city")),
    )
    with pytest.raises(RuntimeError, match="stands for"):
        upkeep.compact_history(spark, awkward.path, out)
    assert read_snapshot(spark, f"{out}/forecasts").isEmpty()


def make_same_timestamp_forecasts(count: int) -> list[dict]:
    base_row = {"run_id": 1, "city": "A", "date": DAYS[0], "hour": "12:00:00"}
    return [base_row | {"row_id": i, "pressure": i} for i in range(count)]


def test_compaction_shuffles_once_without_map_side_aggregation(
    spark, tmp_path, out, written
):
    lake = Lake.write(tmp_path, forecast_history=make_same_timestamp_forecasts(100))
    upkeep.compact_history(spark, lake.path, out)
    post_shuffle_stage, *pre_shuffle_stages = plan_of(written[-1]).split("Exchange")
    assert "Aggregate" not in pre_shuffle_stages[-1]
    assert "Aggregate" in post_shuffle_stage and len(pre_shuffle_stages) == 1


@pytest.mark.parametrize("count", [1000, 4000])
def test_compaction_task_size_stays_bounded_as_history_grows(
    spark, tmp_path, out, monkeypatch, count
):
    monkeypatch.setattr(row_operators, "_ROWS_PER_RANGE", 200, raising=False)
    lake = Lake.write(tmp_path, forecast_history=make_same_timestamp_forecasts(count))
    compacted_df = upkeep.compact_history(spark, lake.path, out)
    assert (
        max(
            row["count"]
            for row in collect_rows(compacted_df.groupBy(F.input_file_name()).count())
        )
        < 400
    )
    assert_rows_equal(compacted_df, lake.sql(get_sql_definitions()["compact_history"]))


def test_compaction_limits_input_split_size_and_restores_session_config(
    spark, tmp_path, out, monkeypatch, configure
):
    monkeypatch.setattr(partitions, "_ROWS_PER_SPLIT", 100, raising=False)
    configure(
        {"spark.sql.files.openCostInBytes": "1", "spark.sql.files.minPartitionNum": "2"}
    )
    lake = Lake.write(tmp_path, forecast_history=make_same_timestamp_forecasts(2000))
    history_path = tmp_path / "forecast_history.parquet"
    pq.write_table(pq.read_table(history_path), history_path, row_group_size=100)
    compact_rows = upkeep.compact_rows
    split_counts = []

    def compact_rows_spy(history_df):
        split_counts.extend(
            collect_rows(history_df.groupBy(F.spark_partition_id()).count())
        )
        return compact_rows(history_df)

    monkeypatch.setattr(upkeep, "compact_rows", compact_rows_spy)
    assert upkeep.compact_history(spark, lake.path, out).count() == 2000
    assert max(split["count"] for split in split_counts) <= 300
    assert spark.conf.get("spark.sql.files.minPartitionNum") == "2"


def test_compaction_aggregates_skewed_duplicates_before_shuffle(
    spark, tmp_path, out, monkeypatch, written
):
    monkeypatch.setattr(row_operators, "_ROWS_PER_RANGE", 200, raising=False)
    base_rows = make_same_timestamp_forecasts(1000)
    hot_key_rows = [base_rows[7] | {"row_id": 1000 + i // 2} for i in range(3000)]
    lake = Lake.write(
        tmp_path, forecast_history=hot_key_rows + base_rows + base_rows[:500]
    )
    assert_rows_equal(
        upkeep.compact_history(spark, lake.path, out),
        lake.sql(get_sql_definitions()["compact_history"]),
    )
    assert "partial_count" in plan_of(written[-1]).split("Exchange")[-1]


def test_compaction_merges_signed_zeros_and_distinguishes_null_positions(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(row_operators, "_ROWS_PER_RANGE", 20, raising=False)
    variants = [{"temp_min": 0.0}, {"temp_min": -0.0}, {"temp_max": 0.0}]
    history_rows = [
        row | variant
        for row in make_same_timestamp_forecasts(50)
        for variant in variants
    ]
    compacted_df = upkeep.compact_history(
        spark, Lake.write(tmp_path, forecast_history=history_rows).path, out
    )
    expected = [
        (row_id, *group)
        for row_id in range(50)
        for group in [(0.0, None, 2), (None, 0.0, 1)]
    ]
    assert_rows_equal(
        compacted_df.select("row_id", "temp_min", "temp_max", "copies"), expected
    )


def test_retagging_changes_only_continents_and_is_idempotent(
    spark, awkward, tmp_path, out
):
    upkeep.retag_continents(spark, awkward.path, out)
    retagged_df = read_snapshot(spark, f"{out}/forecasts")
    assert_rows_equal(retagged_df.drop("continent"), awkward["forecast_history"])
    retagged_lake = Lake.write(
        tmp_path,
        forecast_history=collect_rows(retagged_df),
        continent_by_code=awkward["continent_by_code"],
    )
    assert upkeep.retag_continents(spark, retagged_lake.path).isEmpty()


def test_every_row_is_either_clean_or_quarantined(spark, awkward, out):
    upkeep.history_quarantine(spark, awkward.path, out)
    clean_df = read_snapshot(spark, f"{out}/clean")
    quarantine_df = read_snapshot(spark, f"{out}/quarantine")
    assert_rows_equal(
        clean_df.unionByName(quarantine_df.drop("reasons")), awkward["forecast_history"]
    )
    assert clean_df.join(quarantine_df, "row_id").isEmpty()


def test_dimension_merge_is_order_independent_and_idempotent(spark, awkward, out):
    listings_df, stats_df = (
        read_table(spark, awkward.path, name)
        for name in ("city_listings", "country_stats")
    )
    full_load_table, incremental_table = (
        SnapshotTable(spark, f"{out}/{n}", dimensions.CITY_DIMENSION) for n in range(2)
    )
    dimensions.merge_listings(full_load_table, listings_df, stats_df)
    run_dates = sorted(
        {row["run_date"] for row in awkward["city_listings"]}, reverse=True
    )
    for run_date in [*run_dates, run_dates[1]]:
        dimensions.merge_listings(
            incremental_table,
            listings_df.filter(F.col("run_date") == run_date),
            stats_df,
        )
    assert_rows_equal(incremental_table.read(), collect_rows(full_load_table.read()))


def test_dimension_backfill_of_missed_days_matches_full_rebuild(
    spark, awkward, tmp_path, out
):
    initial_listings = [
        row
        for row in awkward["city_listings"]
        if row["run_date"] == DAYS[0] or row["run_id"] == 1
    ]
    initial_lake = Lake.write(
        tmp_path, city_listings=initial_listings, country_stats=awkward["country_stats"]
    )
    dimensions.city_dimension(spark, initial_lake.path, out)
    assert_rows_equal(
        dimensions.city_dimension(spark, awkward.path, out),
        awkward.sql(get_sql_definitions()["city_dimension"]),
    )


def test_export_partitions_null_and_empty_continents_separately(spark, awkward, out):
    upkeep.export_by_continent(spark, awkward.path, out)
    null_partition_df = (
        CSV.reader(spark).load(f"{out}/forecasts").filter("continent_folder IS NULL")
    )
    assert null_partition_df.count() == sum(
        row["continent"] is None for row in awkward["forecast_history"]
    )
