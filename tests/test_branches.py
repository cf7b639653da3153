"""Test that a continent branch can fail and be retried without affecting the other five."""

from pathlib import Path

import pytest

from forecast_lake.plans import tasks
from forecast_lake.plans.branches import BranchOutputs
from forecast_lake.plans.recovery import retry_continent_branch
from tests.support import naive_payloads as naive
from tests.support.compare import assert_rows_equal
from tests.support.naive_pages import scrape


def get_csv_mtimes(folder, exclude):
    return {
        file: file.stat().st_mtime_ns
        for file in Path(folder).rglob("*.csv")
        if exclude not in str(file)
    }


def test_retried_branch_uses_latest_attempts_and_others_use_first(spark, lake, out):
    responses_desc = sorted(
        lake["forecast_responses"], key=lambda response: -response["response_id"]
    )
    first_responses = {
        (response["run_id"], response["city"]): response for response in responses_desc
    }
    expected = naive.nullify_empty_strings(
        row | {"route_continent": route}
        for _, _, listings in scrape(lake)
        for listing in listings
        for route in naive.get_routed_continents(lake, listing["country"])
        for responses in [
            naive.last_responses(lake) if route == "Asia" else first_responses
        ]
        for row in naive.build_wide_rows(
            lake, responses.get((listing["run_id"], listing["city"] or None))
        )
    )
    assert_rows_equal(retry_continent_branch(spark, lake.path, out), expected)
    failures_df = (
        BranchOutputs(spark, f"{out}/extract").rejects.read().filter("scope = 'branch'")
    )
    assert_rows_equal(
        failures_df.selectExpr("subject", "reason LIKE 'InterruptedError%'"),
        [("Asia", True)],
    )

    tasks.extract_routed_task(
        spark, f"{out}/landed", f"{out}/scrape", f"{out}/extract", "Asia"
    )
    assert_rows_equal(
        tasks.merge_task(spark, f"{out}/extract", f"{out}/merge"), expected
    )
    assert_rows_equal(
        tasks.load_wide_task(spark, f"{out}/merge", f"{out}/load"), expected
    )
