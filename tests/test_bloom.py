"""Test that Bloom filter pruning has no false negatives, a bounded size and a low false positive rate."""

import pytest
from pyspark.sql import functions as F

from forecast_lake.operators import bloom, joins
from forecast_lake.operators.bloom import BloomFilter
from forecast_lake.plans import daily, extract
from tests.support import naive_payloads as naive
from tests.support.compare import assert_rows_equal
from tests.support.plans import get_columns_per_exchange, plan_of

NUM_KEYS = 100_000


@pytest.mark.parametrize(
    "max_bytes, size, passing", [(10**9, 200_000, 0.002), (102_400, 102_400, 0.04)]
)
def test_false_positive_rate_at_full_and_capped_size(
    spark, monkeypatch, max_bytes, size, passing
):
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", max_bytes)
    bloom_filter = BloomFilter.of(
        spark.range(NUM_KEYS).select(F.xxhash64("id").alias("hash")), NUM_KEYS
    )
    assert (
        bloom_filter.size_bytes == size
        and bloom_filter.table.count() <= bloom_filter.blocks
    )
    probed_df = bloom_filter.probe(
        spark.range(4 * NUM_KEYS).withColumn("_filter", F.lit(0)), F.xxhash64("id")
    )
    true_positives, false_positives = probed_df.selectExpr(
        f"count_if(id < {NUM_KEYS})", f"count_if(id >= {NUM_KEYS})"
    ).first()
    assert (
        true_positives == NUM_KEYS
        and passing / 5 < false_positives / (3 * NUM_KEYS) < passing
    )
    assert not get_columns_per_exchange(probed_df) and "Python" not in plan_of(
        probed_df
    )


def test_prefilter_prunes_when_keys_exceed_broadcast_limit(spark):
    keys_df = spark.range(0, 2 * joins.MAX_BROADCAST_KEYS + 2, 2)
    counts_df = joins.prefilter_by_keys(
        spark.range(200_000), keys_df, ["id"]
    ).selectExpr("count_if(id % 2 = 0)", "count(*)")
    num_matches, num_rows = counts_df.first()
    assert num_matches == 100_000 < num_rows < 100_300


@pytest.mark.parametrize(
    "limits", [(9, 64), (0, 64), (0, 0)], ids=["hashes", "filter", "neither"]
)
def test_split_by_keys_keeps_each_row_exactly_once(spark, monkeypatch, limits):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limits[0])
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", limits[1])
    keys = [None, None, 1, 1, 2, 3]
    df = spark.createDataFrame([(key,) for key in keys], "key int")
    candidates_df, unmatched_df = joins.split_by_keys(
        df, "key", spark.createDataFrame([(None,), (1,), (1,)], "wanted int")
    )
    assert_rows_equal(candidates_df, zip(keys[:4] if limits[1] else keys))
    assert_rows_equal(candidates_df.union(unmatched_df), zip(keys))
    assert_rows_equal(joins.deduplicate_by_key(df, "key"), zip(set(keys)))


def test_bloom_pruning_before_parsing_preserves_job_output(
    spark, lake, monkeypatch, written
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    assert_rows_equal(
        extract.extract_city_forecasts(spark, lake.path),
        naive.narrow_rows_for_listings(lake, lake["city_listings"]),
    )
    (plan,) = (plan for plan in map(plan_of, written) if "from_json(" in plan)
    assert "word7" in plan.partition("from_json(")[2]
    assert_rows_equal(
        daily.daily_load_thirty_countries(spark, lake.path),
        naive.expected_daily_strict(lake, 30),
    )
