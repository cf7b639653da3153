"""Compare the scraping jobs with a brute-force reference implementation."""

from forecast_lake.reports.runs import run_failure_report
from tests.support import naive_pages as naive
from tests.support.compare import assert_rows_equal
from tests.support.naive_payloads import nullify_empty_strings, by_name


def expected_listed_cities(lake):
    return [city for _, _, cities in naive.scrape(lake) for city in cities]


def test_run_failure_report(spark, lake):
    expected = [
        (index_page["run_id"], mode, *outcome)
        for mode, limit in (("first1", 1), ("first30", 30), ("all", None))
        for index_page, outcome, _ in naive.scrape(
            lake, limit, strict=limit is not None
        )
    ]
    assert_rows_equal(run_failure_report(spark, lake.path), expected)
