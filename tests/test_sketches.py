"""Compare sketch estimates with exact results to verify their error bounds."""

import datetime as dt
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from forecast_lake.reports import sketches
from tests.support.compare import collect_rows
from tests.support.lakes import Lake


def test_quantile_rank_error_is_within_one_percent(spark, lake):
    groups = defaultdict(list)
    for row in lake["forecast_history"]:
        if row["temperature"] is not None:
            groups[row["continent"], row["date"]].append(row["temperature"])
    estimates = collect_rows(sketches.approx_temperature_quantiles(spark, lake.path))
    assert len(estimates) == len(groups)
    for row in estimates:
        values = sorted(groups[row["continent"], row["date"]])
        assert row["readings"] == len(values)
        for name, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            assert row[name] in values
            assert bisect_left(values, row[name]) <= (q + 0.01) * len(values)
            assert bisect_right(values, row[name]) >= (q - 0.01) * len(values)


def test_approx_distinct_coverage_is_within_five_percent(spark, lake):
    rows_with_city = [
        row for row in lake["forecast_history"] if row["city"] is not None
    ]
    estimates = collect_rows(sketches.approx_distinct_coverage(spark, lake.path))
    assert {row["run_date"]: row["row_count"] for row in estimates} == Counter(
        row["run_date"] for row in rows_with_city
    )
    for estimate in estimates:
        cumulative_rows = [
            row for row in rows_with_city if row["run_date"] <= estimate["run_date"]
        ]
        daily_rows = [
            row for row in cumulative_rows if row["run_date"] == estimate["run_date"]
        ]
        for suffix, rows in (("", daily_rows), ("_so_far", cumulative_rows)):
            forecast_keys = {(row["city"], row["date"], row["hour"]) for row in rows}
            assert estimate[f"cities{suffix}"] == pytest.approx(
                len({row["city"] for row in rows}), rel=0.05
            )
            assert estimate[f"instants{suffix}"] == pytest.approx(
                len(forecast_keys), rel=0.05
            )


def test_saturated_sketches_merge_and_ignore_duplicates(spark):
    history_df = spark.range(300_000).selectExpr(
        "string(id % 100000) AS city",
        "date_from_unix_date(int(id % 3)) AS run_date",
        "run_date AS date",
        "'' AS hour",
    )
    date_range = dt.date(1970, 1, 1), dt.date(1970, 1, 2)
    estimate, estimate_with_duplicates = (
        sketches.estimate_coverage(
            sketches.build_coverage_sketches(df), *date_range
        ).first()
        for df in (history_df, history_df.union(history_df).repartition(5))
    )
    assert estimate == estimate_with_duplicates
    assert tuple(estimate) == pytest.approx((100_000, 200_000), rel=0.05)


def assert_frequent_names(spark, lake):
    counts = Counter(row["city"] for row in lake["forecast_responses"])
    max_error = 0.001 * counts.total()
    estimates = {
        row["city"]: row["requests"]
        for row in collect_rows(sketches.approx_frequent_names(spark, lake.path))
    }
    assert {city for city, count in counts.items() if count >= 2 * max_error} <= set(
        estimates
    )
    assert all(
        counts[city] >= max_error and abs(estimate - counts[city]) <= max_error
        for city, estimate in estimates.items()
    )


def test_frequent_names(spark, lake):
    assert_frequent_names(spark, lake)


def test_frequent_names_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    names = [f"busy {n // 2 % 250}" if n % 2 else f"rare {n}" for n in range(200_000)]
    assert_frequent_names(
        spark,
        Lake.write(tmp_path, forecast_responses=[{"city": name} for name in names]),
    )
