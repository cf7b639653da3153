"""Test the payload extraction jobs against a naive reference flattener."""

import datetime as dt

from forecast_lake.plans import extract
from forecast_lake.plans.upkeep import upsert_current_forecast
from tests.support import naive_payloads as naive
from tests.support.compare import assert_rows_equal, read_snapshot


def test_flatten_narrow(spark, lake):
    expected = [
        row
        for response in naive.deduplicate_responses(lake)
        for row in naive.validate_response(response, "narrow")[1]
    ]
    assert_rows_equal(extract.flatten_narrow(spark, lake.path), expected)


def test_flatten_wide(spark, lake):
    expected = [
        row
        for response in naive.deduplicate_responses(lake)
        for row in naive.build_wide_rows(lake, response)
    ]
    assert_rows_equal(extract.flatten_wide(spark, lake.path), expected)


def test_salvage_returns_only_wide_validation_rejects(spark, lake):
    rejected = [
        response
        for response in naive.deduplicate_responses(lake)
        if not naive.build_wide_rows(lake, response)
    ]
    expected = [
        row
        for response in rejected
        for row in naive.build_wide_rows(lake, response, "lenient")
    ]
    assert_rows_equal(extract.salvage_wide_rejects(spark, lake.path), expected)


def test_payload_validation_and_quarantine(spark, lake, out):
    expected = []
    for response in naive.deduplicate_responses(lake):
        for shape in ("narrow", "wide"):
            verdict, rows = naive.validate_response(response, shape)
            expected.append(
                response | {"shape": shape, "verdict": verdict, "entries": len(rows)}
            )
    assert_rows_equal(extract.payload_validation(spark, lake.path, out), expected)
    assert_rows_equal(
        read_snapshot(spark, f"{out}/quarantine"),
        [row for row in expected if row["verdict"] != "ok"],
    )


def test_extract_city_forecasts_and_rejects(spark, lake, out):
    listings = lake["city_listings"]
    assert_rows_equal(
        extract.extract_city_forecasts(spark, lake.path, out),
        naive.narrow_rows_for_listings(lake, listings),
    )
    verdicts = {
        (
            listing["run_id"],
            listing["city"],
            naive.validate_response(naive.get_latest_response(lake, listing), "narrow")[
                0
            ],
        )
        for listing in listings
        if listing["city"] is not None
    }
    rejects_df = read_snapshot(spark, f"{out}/rejects").select(
        "run_id", "subject", "reason"
    )
    assert_rows_equal(
        rejects_df, [verdict for verdict in verdicts if verdict[2] != "ok"]
    )


def test_extract_by_continent(spark, lake):
    assert_rows_equal(
        extract.extract_by_continent(spark, lake.path),
        naive.wide_rows_for_listings(lake, lake["city_listings"]),
    )


def expected_merged_forecasts(lake):
    rows_by_key = {
        (row["city"], row["date"], row["hour"]): row | {"action": "kept"}
        for row in sorted(
            lake["forecast_history"], key=lambda row: (row["run_date"], row["row_id"])
        )
        if row["city"] is not None
    }
    existing_keys = set(rows_by_key)
    updates = [
        row
        for response in naive.deduplicate_responses(lake)
        for row in naive.build_wide_rows(lake, response)
    ]
    for update in sorted(
        updates, key=lambda row: (row["run_date"], row["response_id"], row["pos"])
    ):
        date = dt.date.fromisoformat(update["date"])
        key = (update["city"], date, update["hour"])
        if key not in rows_by_key or update["run_date"] >= rows_by_key[key]["run_date"]:
            rows_by_key[key] = update | {
                "date": date,
                "action": "updated" if key in existing_keys else "inserted",
            }
    return rows_by_key.values()


def test_upsert_current_forecast(spark, lake):
    assert_rows_equal(
        upsert_current_forecast(spark, lake.path), expected_merged_forecasts(lake)
    )


def test_upsert_is_idempotent(spark, awkward, out):
    upsert_current_forecast(spark, awkward.path, out)
    assert_rows_equal(
        upsert_current_forecast(spark, awkward.path, out).drop("action"),
        expected_merged_forecasts(awkward),
    )
