"""Test the page and payload audits against reference implementations."""

from collections import Counter, defaultdict
from urllib.parse import quote_plus

from forecast_lake.plans.crawl import request_plan
from forecast_lake.reports import runs
from forecast_lake.reports.requests import payload_key_census
from tests.support import naive_payloads as naive
from tests.support.compare import assert_rows_equal
from tests.support.naive_pages import scrape, slug


def test_request_plan(spark, lake):
    requests = Counter()
    for listing in lake["city_listings"]:
        run_id = listing["run_id"]
        country = listing["country"]
        city = listing["city"]
        requests[run_id, "/countries", "countries"] += 1
        if country is not None:
            requests[run_id, f"/cities/{slug(country)}", "cities"] += 1
        if city is not None:
            requests[
                run_id,
                f"/data/2.5/forecast?q={quote_plus(city)}&cnt=40&units=metric",
                "forecast",
            ] += 1
    assert_rows_equal(
        request_plan(spark, lake.path),
        [(*request, count) for request, count in requests.items()],
    )


def test_run_funnel(spark, lake):
    expected = []
    for index_page, _, listings in scrape(lake):
        routed = [
            listing
            for listing in listings
            if naive.get_routed_continents(lake, listing["country"])
        ]
        outcomes = [
            naive.validate_response(naive.get_latest_response(lake, listing), "wide")[0]
            for listing in routed
        ]
        num_http_ok = sum(
            outcome not in ("absent", "transport", "http") for outcome in outcomes
        )
        num_countries = len({listing["country_pos"] for listing in listings})
        num_rows = len(naive.wide_rows_for_listings(lake, listings))
        expected.append(
            (
                index_page["run_id"],
                num_countries,
                len(listings),
                len(routed),
                num_http_ok,
                outcomes.count("ok"),
                num_rows,
            )
        )
    assert_rows_equal(runs.run_funnel(spark, lake.path), expected)


def test_wrong_country_answers(spark, lake):
    country_codes = {
        country["country"]: country["cca2"] for country in lake["country_stats"]
    }
    mismatches = defaultdict(list)
    for listing in lake["city_listings"]:
        expected_code = country_codes.get(listing["country"])
        for row in naive.narrow_rows_for_listings(lake, [listing])[:1]:
            if expected_code and row["country"] not in (None, expected_code):
                mismatches[
                    listing["country"], listing["city"], row["country"], expected_code
                ].append(listing)
    expected = [
        (
            *key,
            len({listing["run_id"] for listing in listings}),
            max(listing["run_date"] for listing in listings),
        )
        for key, listings in mismatches.items()
    ]
    assert_rows_equal(runs.wrong_country_answers(spark, lake.path), expected)


def test_continent_conflicts(spark, lake):
    conflicts = defaultdict(list)
    for row in naive.wide_rows_for_listings(lake, lake["city_listings"]):
        if row["continent"] != row["route_continent"]:
            conflicts[row["route_continent"], row["country"], row["continent"]].append(
                row
            )
    expected = [
        (
            *key,
            len(rows),
            len({row["city"] for row in rows} - {None}),
            len({row["run_id"] for row in rows}),
        )
        for key, rows in conflicts.items()
    ]
    assert_rows_equal(runs.continent_conflicts(spark, lake.path), expected)


def walk_json_paths(value, path):
    if isinstance(value, dict):
        yield path, "object"
        for key, child in value.items():
            yield from walk_json_paths(child, f"{path}.{key}")
    elif isinstance(value, list):
        yield path, "array"
        for child in value:
            yield from walk_json_paths(child, f"{path}[]")
    else:
        yield path, {str: "string", bool: "boolean", type(None): "null"}.get(
            type(value), "number"
        )


def test_payload_key_census(spark, lake):
    occurrences = Counter()
    response_counts = Counter()
    for response in naive.deduplicate_responses(lake):
        if response["status"] is not None and response["status"] < 400:
            root = naive.parse_object(response["body"]) or {}
            fields = [
                (response["run_date"], *field)
                for key, value in root.items()
                for field in walk_json_paths(value, key)
            ]
            occurrences.update(fields)
            response_counts.update(set(fields))
    expected = [
        (*key, count, response_counts[key]) for key, count in occurrences.items()
    ]
    assert_rows_equal(payload_key_census(spark, lake.path), expected)
