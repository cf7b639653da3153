"""Reference implementation of payload flattening and daily loads, processing one response at a time."""

from __future__ import annotations

import datetime as dt
import json
import math
from functools import cache

from tests.support.naive_pages import get_latest_attempts, scrape

ROUTED_CONTINENTS = {
    "Asia",
    "Europe",
    "Africa",
    "North America",
    "South America",
    "Oceania",
}
MISSING = object()

NARROW_FIELDS = {
    "dt": ("entry dt", "epoch"),
    "temperature": ("entry main temp", float),
    "windspeed": ("entry wind speed", float),
    "winddirection": ("entry wind deg", float),
    "weathercode": ("entry weather 0 id", int),
    "latitude": ("root city coord lat", float),
    "longitude": ("root city coord lon", float),
    "country": ("root city country", str),
}
WIDE_FIELDS = {
    **NARROW_FIELDS,
    **{
        name: (f"entry main {name}", float)
        for name in ("feels_like", "temp_min", "temp_max")
    },
    **{
        name: (f"entry main {name}", int)
        for name in ("pressure", "sea_level", "grnd_level", "humidity")
    },
    **{
        f"weather_{name}": (f"entry weather 0 {name}", str)
        for name in ("main", "description", "icon")
    },
    **{name: (f"root city {name}", "epoch") for name in ("sunrise", "sunset")},
    "clouds_all": ("entry clouds all", int),
    "winddirection": ("entry wind deg", int),
    "windgust": ("entry wind gust", float),
    "visibility": ("entry visibility", int),
    "pop": ("entry pop", float),
    "sys_pod": ("entry sys pod", str),
}
PAYLOAD_SHAPES = {
    "narrow": (NARROW_FIELDS, 5, ()),
    "wide": (WIDE_FIELDS, 40, ()),
    "lenient": (WIDE_FIELDS, 40, ("windgust", "visibility", "sea_level", "grnd_level")),
}


def parse_object(body):
    try:
        root = json.loads(body, parse_constant=int)
    except (TypeError, ValueError, RecursionError):
        return None
    return root if isinstance(root, dict) else None


def get_nested_value(value, path):
    for segment in path.split():
        if segment == "0":
            value = value[0] if isinstance(value, list) and value else MISSING
        else:
            value = value.get(segment, MISSING) if isinstance(value, dict) else MISSING
    return value


def cast_value(value, kind):
    if value is MISSING or (value is None and kind != "epoch"):
        return None
    if type(value) not in ((str,) if kind is str else (int, float)):
        raise ValueError(value)
    if kind is str:
        return value
    if (
        not math.isfinite(value)
        or (kind is not float and value % 1)
        or (kind is int and not -(2**31) <= value < 2**31)
    ):
        raise ValueError(value)
    return (
        dt.datetime(1970, 1, 1) + dt.timedelta(seconds=value)
        if kind == "epoch"
        else kind(value)
    )


def validate_response(response, shape):
    """Return the response's validation outcome and flattened rows."""
    if response is None:
        return "absent", []
    if response["status"] is None or response["status"] >= 400:
        return "transport" if response["status"] is None else "http", []
    outcome, rows = _validate_body(response["body"], shape)
    metadata = {
        name: response[name] for name in ("response_id", "run_id", "run_date", "city")
    }
    return outcome, [metadata | row for row in rows]


@cache
def _validate_body(body, shape):
    fields, horizon, optional = PAYLOAD_SHAPES[shape]
    root = parse_object(body)
    if root is None:
        return "json", []
    if not isinstance(root.get("list"), list):
        return "no_list", []
    raw_rows = [
        {
            name: get_nested_value({"root": root, "entry": entry}, path)
            for name, (path, _) in fields.items()
        }
        for entry in root["list"][:horizon]
    ]
    if any(
        value is MISSING and name not in optional
        for raw_row in raw_rows
        for name, value in raw_row.items()
    ):
        return "missing", []
    try:
        rows = [
            {
                name: cast_value(value, fields[name][1])
                for name, value in raw_row.items()
            }
            for raw_row in raw_rows
        ]
    except (ValueError, OverflowError):
        return "value", []
    for pos, (row, raw_row) in enumerate(zip(rows, raw_rows)):
        row.update(
            pos=pos,
            date=row["dt"].date(),
            hour=str(row["dt"].time()),
            patched=MISSING in raw_row.values(),
        )
        if shape != "narrow":
            row.update({name: str(row[name]) for name in ("date", "sunrise", "sunset")})
    return "ok" if rows else "empty", rows


def deduplicate_responses(lake):
    return {
        response["response_id"]: response for response in lake["forecast_responses"]
    }.values()


@cache
def continents(lake, lookup, key, value):
    lookup_rows = sorted(lake[lookup], key=lambda row: row["line_no"])
    return [
        row["continent"]
        for row in lookup_rows
        if value is not None and row[key] == value
    ]


def by_code(lake, code):
    return continents(lake, "continent_by_code", "cca2", code)


def by_name(lake, country):
    return continents(lake, "continent_by_name", "country", country)


def get_routed_continents(lake, country):
    return [
        continent
        for continent in by_name(lake, country)
        if continent in ROUTED_CONTINENTS
    ]


def build_wide_rows(lake, response, shape="wide"):
    rows = validate_response(response, shape)[1]
    return [
        row | {"continent": (by_code(lake, row["country"]) or ["unknown"])[0]}
        for row in rows
    ]


def left_join_continents(lake, rows):
    return [
        row | {"continent": continent}
        for row in rows
        for continent in by_code(lake, row["country"]) or [None]
    ]


def nullify_empty_strings(rows):
    return [
        {name: None if value == "" else value for name, value in row.items()}
        for row in rows
    ]


@cache
def last_responses(lake):
    return get_latest_attempts(lake["forecast_responses"], "city", "response_id")


def get_latest_response(lake, listing):
    return last_responses(lake).get((listing["run_id"], listing["city"]))


def narrow_rows_for_listings(lake, listings):
    return nullify_empty_strings(
        row
        for listing in listings
        for row in validate_response(get_latest_response(lake, listing), "narrow")[1]
    )


def wide_rows_for_listings(lake, listings):
    return nullify_empty_strings(
        row | {"route_continent": route}
        for listing in listings
        for route in get_routed_continents(lake, listing["country"])
        for row in build_wide_rows(lake, get_latest_response(lake, listing))
    )


def expected_daily_strict(lake, limit, max_city=math.inf):
    for _, _, listings in scrape(lake, limit, strict=True):
        rows = narrow_rows_for_listings(lake, listings)
        if all(len(row["city"] or "") <= max_city for row in rows):
            yield from rows


def expected_daily_continent(lake):
    for index_page, _, listings in scrape(lake):
        rows = (
            row
            for listing in listings
            for row in validate_response(get_latest_response(lake, listing), "narrow")[
                1
            ]
        )
        yield from nullify_empty_strings(
            row | {"run_date": index_page["run_date"]}
            for row in left_join_continents(lake, rows)
        )


def expected_daily_wide(lake):
    return [
        row
        for _, _, listings in scrape(lake)
        for row in wide_rows_for_listings(lake, listings)
    ]
