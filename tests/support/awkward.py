"""Edge-case data for the test lake. All names, pages, payloads and corrupt records are synthetic."""

from __future__ import annotations

import csv
import datetime as dt
import html
import io
import json
import random
from itertools import count

from forecast_lake import schemas

# Daylight saving time starts in North America on the second of these days, skipping an hour.
DAYS = [dt.date(2024, 3, 9) + dt.timedelta(days=n) for n in range(4)]

CITIES = [
    "Alder",
    "alder",
    "Alder, Upper",
    'The "Old" Mill',
    "Two\nLines",
    "Two\r\nLines",
    "NA",
    "None",
    "0450",
    "",
    "Café",
    "Cafe\u0301",
    "𠮟 Bay",
    "ｚ Bay",
    "A*B~C+D&E=F/G%",
    "back\\slash\\",
    "#hash",
    "𠮟" * 255,
]
LONG_CITY = "L" * 256
COUNTRIES = [
    "Norland",
    "Côte d'Or",
    "A  B",
    "Twice & Again",
    "ΟΔΟΣ İki",
    "Icefield",
    "Nowhere",
    "Lowcase",
]
CODES = ["NO", "NA", "CO", "TW", "NU", "XX", "no", "", None]


def make_timestamp(day: dt.date, seconds: float = 0) -> dt.datetime:
    return dt.datetime.combine(day, dt.time()) + dt.timedelta(seconds=seconds)


def build_index_html(countries: list[str | None]) -> str:
    rows = "".join(
        (
            "<tr><th>broken</th></tr>"
            if name is None
            else f"<tr><th>1</th><td>\n {html.escape(name)}&nbsp;</td></tr>"
        )
        for name in countries
    )
    unrelated_table = (
        '<table class="wpr-table-mini"><tbody><tr><td>Decoy</td></tr></tbody></table>'
    )
    return (
        f'{unrelated_table}<TABLE class="wide wpr-table"><tbody>{rows}</tbody></TABLE>'
    )


def build_city_html(cities: list[str]) -> str:
    rows = "".join(
        f"<tr><th><a>{html.escape(city)}</a></th><td>{len(city) % 3 or ''}</td></tr>"
        for city in cities
    )
    return f"<!-- <table></table> --><table><tbody>{rows}</tbody></table>"


def build_payload(
    entries: int = 7, country: str | None = "NO", day: dt.date = DAYS[0]
) -> dict:
    start_epoch = int((make_timestamp(day) - dt.datetime(1970, 1, 1)).total_seconds())
    fixed_readings = {
        "pressure": 1013,
        "sea_level": 1013,
        "grnd_level": 990,
        "humidity": 60,
    }
    return {
        "list": [
            {
                "dt": start_epoch + 9000 + 10800 * n,
                "main": {
                    "temp": n - 0.25,
                    "feels_like": n,
                    "temp_min": -1e-4,
                    "temp_max": 12.5,
                    **fixed_readings,
                },
                "weather": [
                    {
                        "id": 500 + n,
                        "main": "Rain",
                        "description": 'light, "fine"',
                        "icon": "10d",
                    }
                ],
                "clouds": {"all": 75},
                "wind": {"speed": 3.5, "deg": 45 * (n % 9), "gust": 6},
                "visibility": 10000,
                "pop": 0.5,
                "sys": {"pod": "d"},
            }
            for n in range(entries)
        ],
        "city": {
            "coord": {"lat": 1.5, "lon": -2},
            "country": country,
            "sunrise": start_epoch + 9000,
            "sunset": 0,
        },
    }


DROP = object()


def build_mutated_payload(path: str, value, entries: int = 7) -> str:
    """Return a JSON payload with the value at the dotted path replaced, or removed if `value` is `DROP`."""
    payload = parent = build_payload(entries)
    *parent_keys, leaf_key = (
        int(key) if key.isdigit() else key for key in path.split(".")
    )
    for key in parent_keys:
        parent = parent[key]
    if value is DROP:
        del parent[leaf_key]
    else:
        parent[leaf_key] = value
    return json.dumps(payload)


def build_edge_case_bodies() -> list[str | None]:
    valid_body = json.dumps(build_payload())
    entry_fields = [
        "dt",
        "main.temp",
        "main.humidity",
        "main.sea_level",
        "wind.deg",
        "wind.gust",
        "weather.0.id",
        "sys.pod",
    ]
    leaf_paths = [f"list.1.{field}" for field in entry_fields] + [
        "city.country",
        "city.sunrise",
        "city.coord.lat",
    ]
    replacements = [DROP, None, "12", 12, 12.0, 12.5, 2**31, True, [], {}]
    parent_paths = [
        "list",
        "city",
        "city.coord",
        "list.0",
        "list.0.wind",
        "list.0.weather",
        "list.6",
        "list.6.main",
    ]
    epochs = [
        -1,
        -62135596800,
        -62135596801,
        253402300799,
        253402300800,
        1710037800000,
        10**30,
    ]
    return [
        *(
            build_mutated_payload(path, value)
            for path in leaf_paths
            for value in replacements
        ),
        *(
            build_mutated_payload(path, value)
            for path in parent_paths
            for value in (DROP, None, "text", 5, [], {}, [None], [[]])
        ),
        *(
            build_mutated_payload(path, epoch)
            for path in ("list.0.dt", "city.sunset")
            for epoch in epochs
        ),
        *(
            build_mutated_payload(f"list.{n}.visibility", DROP, entries=42)
            for n in (4, 5, 39, 40)
        ),
        build_mutated_payload(
            "list.0.weather", [build_payload()["list"][0]["weather"][0], "ignored"]
        ),
        build_mutated_payload("list.0.main.temp", "NaN"),
        build_mutated_payload("list.0.main.temp", float("nan")),
        build_mutated_payload(
            "extra", {"a.b": [[1, None], []], "Deep": {"er": {"": True}}}
        ),
        valid_body.replace("3.5", "[" * 50_000, 1),
        valid_body.replace('"temp":', '"TEMP":'),
        valid_body.replace('"temp":', '"\\u0074emp":'),
        valid_body.replace("3.5", "35e-1"),
        valid_body.replace("3.5", "1e999"),
        valid_body.replace('"list"', "'list'"),
        json.dumps(build_payload(), indent=2) + "\n",
        *(f"{valid_body}{suffix}" for suffix in (" trailing", "}", valid_body, ",")),
        *(
            f"{valid_body}{suffix}"
            for suffix in (
                ',"x":1',
                ',"closed":true} garbage',
                ",{}",
                ",{}]} garbage",
                '],"x":[{}',
            )
        ),
        '{"cod":"200"},"list":[]',
        *(
            f"[{valid_body}]",
            f" \n{valid_body}",
            valid_body[:-1],
            valid_body[:200],
            "{}",
            "null",
            "5",
            '"text"',
            "",
            "<html>",
            None,
        ),
    ]


def _generate_pages_and_responses(rng: random.Random) -> dict[str, list[dict]]:
    padded_countries = [*COUNTRIES[:2], *(f"Filler {n}" for n in range(28))]
    index_responses = [
        *((200, build_index_html(COUNTRIES[n:] + COUNTRIES[:2])) for n in range(6)),
        (200, build_index_html(["Norland", None, "Côte d'Or"])),
        (200, build_index_html([*padded_countries, None])),
        (200, build_index_html([*padded_countries, "A  B"])),
        (200, build_index_html([None, "Norland"])),
        (200, build_index_html([])),
        (200, build_index_html(["", "Norland"])),
        (200, '<table class="wpr-table"><tr><td>Norland</td></tr></table>'),
        (200, "<p>No table</p>"),
        (200, None),
        (503, build_index_html(COUNTRIES)),
        (None, None),
    ]
    bad_pages = {
        (1, "a--b"): (None, None),
        (2, "a--b"): (
            200,
            "<table><tbody><tr><th>Alder</th><td>1</td></tr><tr><th>Cut off</th>",
        ),
        (3, "twice-&-again"): (200, build_city_html(["Alder", LONG_CITY])),
        (4, "icefield"): (301, build_city_html(["Alder"])),
        (4, "lowcase"): (200, None),
        (5, "norland"): (200, "<table><tr><th>No body</th><td>1</td></tr></table>"),
        (8, "a--b"): (None, None),
        (0, "norland"): (
            200,
            "<table><tbody><tr data-href=/c/x/><th>NA</th><td class=n/>1</td></tr></tbody></table>",
        ),
        (3, "norland"): (
            200,
            f"<table><tbody><tr><th>&#{'0' * 5000}78;A</th><td>&#{'1' * 5000};</td></tr>",
        ),
    }
    tables = {
        "index_pages": [],
        "city_pages": [],
        "forecast_responses": [],
        "city_listings": [],
    }
    ids = count(1)

    def append_response(
        table: str, run: dict, status: int | None, body: str | None, **key_fields
    ) -> None:
        seconds = rng.choice(
            [
                0,
                60,
                3599.5,
                3600,
                3600.5,
                9000,
                9000.25,
                9059.999999,
                9060,
                86370,
                86400,
                86430,
            ]
        )
        response = {
            "fetched_at": make_timestamp(run["run_date"], seconds),
            "status": status,
            "body": body,
        }
        tables[table].append(
            run | key_fields | response | {"error": None if status else "timed out"}
        )

    for run_id, (status, body) in enumerate(index_responses):
        run = {"run_id": run_id, "run_date": DAYS[run_id % 3]}
        append_response("index_pages", run, status, body)
        for country in [*COUNTRIES, ""]:
            slug = country.lower().replace(" ", "-")
            if country != "Nowhere":
                append_response(
                    "city_pages",
                    run,
                    200,
                    build_city_html(["Superseded"]),
                    page_id=next(ids),
                    slug=slug,
                )
                latest_response = bad_pages.get(
                    (run_id, slug), (200, build_city_html(rng.choices(CITIES, k=5)))
                )
                append_response(
                    "city_pages", run, *latest_response, page_id=next(ids), slug=slug
                )
        for city in (
            [*CITIES[1:], LONG_CITY, *rng.choices(CITIES, k=6)] if run_id < 12 else []
        ):
            status = (
                200
                if city == LONG_CITY
                else rng.choice([200] * 12 + [203, 400, 404, 429, 500, None])
            )
            body = json.dumps(
                build_payload(rng.choice([2, 6]), rng.choice(CODES), rng.choice(DAYS))
            )
            append_response(
                "forecast_responses",
                run,
                status,
                body,
                response_id=next(ids),
                city=city,
                cnt=40,
            )
        for _ in range(30):
            population = rng.choice(
                [
                    "1,200",
                    "1200",
                    "0",
                    "007",
                    "12,00",
                    "1200\n",
                    "١٢",
                    "1" * 13,
                    "~5",
                    "900",
                    None,
                ]
            )
            country = rng.choice([*COUNTRIES, " Norland\u00a0", None])
            city = rng.choice([*CITIES, None])
            tables["city_listings"].append(
                run | {"country": country, "city": city, "population": population}
            )

    run = {"run_id": 99, "run_date": DAYS[3]}
    for case_idx, body in enumerate(build_edge_case_bodies()):
        append_response(
            "forecast_responses",
            run,
            200,
            body,
            response_id=next(ids),
            city=f"Odd {case_idx}",
            cnt=40,
        )
        tables["city_listings"].append(
            run | {"country": "Côte d'Or", "city": f"Odd {case_idx}"}
        )
    append_response(
        "forecast_responses",
        run,
        200,
        json.dumps(build_payload(2)),
        response_id=next(ids),
        city="Crowd",
        cnt=5,
    )
    tables["city_listings"] += [
        run | {"country": "Twice & Again", "city": "Crowd"}
    ] * 333
    tables["forecast_responses"] += rng.choices(tables["forecast_responses"], k=80)
    return tables


_NEAR_INTEGER_STRINGS = ["800.00000000000001", "1e-400", "-80000000000000001E-14"]
_EXACT_INTEGER_STRINGS = [
    "800.00000000000000000",
    "0e-400",
    "+0.00000000000000008E19",
    "80000000000000000e-14",
]


def csv_text(records: list[list[str]], **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


def _generate_file_contents(rng: random.Random, columns: list[str]) -> list[str]:
    def make_record(**overrides: str) -> list[str]:
        defaults = {
            "city": rng.choice([*CITIES, " padded "]),
            "date": "2024-03-10",
            "hour": "02:30:00",
        }
        values = (
            defaults
            | {
                "country": rng.choice(CODES) or "",
                "Continent": rng.choice(["Asia", ""]),
            }
            | overrides
        )
        return [
            values.get(column, rng.choice(["800", "800.0", "-1", "+8e2", ""]))
            for column in columns
        ]

    edge_case_values = {
        "temperature": [
            "calm",
            "NaN",
            "Infinity",
            " 1",
            "1\n",
            "1d",
            "0x1p3",
            "1e999",
            "1,5",
            ".5",
            "5.",
            ".",
            "١",
        ],
        "weathercode": [
            "800.5",
            "2147483647",
            "2147483648",
            "-2147483648",
            "1" * 19,
            *_NEAR_INTEGER_STRINGS,
            *_EXACT_INTEGER_STRINGS,
        ],
        "date": [
            "2024-02-30",
            "2024-3-1",
            "0000-01-01",
            "0001-01-01",
            "2024-03-10 ",
            "1582-10-10",
            "",
        ],
        "hour": ["24:00:00", "12:00:60", "2:30:00", ""],
        "city": [LONG_CITY, '"', ",", "\r"],
    }
    valid_rows = [columns, make_record(), make_record(), make_record()]
    return [
        *(
            csv_text([columns, make_record(), make_record(**{column: value})])
            for column in edge_case_values
            for value in edge_case_values[column]
        ),
        *(
            "",
            "\n",
            "\r\n\n",
            csv_text([columns]),
            csv_text(valid_rows),
            csv_text(valid_rows).rstrip("\r\n"),
        ),
        "\n" + csv_text(valid_rows, lineterminator="\n\n", quoting=csv.QUOTE_ALL),
        csv_text([row[::-1] for row in valid_rows]),
        csv_text([row[:-1] for row in valid_rows]),
        csv_text([row[:4] + row[5:] for row in valid_rows]),
        csv_text(
            [[*row, row[0] if n == 0 else "second"] for n, row in enumerate(valid_rows)]
        ),
        csv_text([[column.upper() for column in columns], make_record()]),
        csv_text(
            [
                *valid_rows,
                columns,
                make_record()[:3],
                [*make_record(), "surplus"],
                [""],
                [" "],
                [""] * len(columns),
            ]
        ),
    ]


def _generate_staged_files(rng: random.Random) -> list[dict]:
    basic_columns = schemas.BASIC_FORECAST.names
    wide_columns = [*schemas.WIDE_FORECAST.names[:-1], "Continent"]
    layouts = {
        "load7": basic_columns,
        "load9": [*basic_columns, "country", "Continent"],
        "extract10": [*basic_columns, "latitude", "longitude", "country"],
        "load28": wide_columns,
    }
    staged_files = [
        (layout, rng.randrange(15), "batch.csv", content)
        for layout, columns in layouts.items()
        for content in _generate_file_contents(rng, columns)
    ]
    branch_file_names = [f"forecast_{n}.csv" for n in range(6)]
    staged_files += [
        ("branch28", n // 8, branch_file_names[n % 6], content)
        for n, content in enumerate(_generate_file_contents(rng, wide_columns))
    ]
    csv_without_continent = "city,date\nAlder,2024-03-10\n"
    for run_id, last_content in (
        (20, csv_without_continent),
        (21, "city,Continent\n"),
        (22, ""),
    ):
        staged_files += [
            ("branch28", run_id, name, csv_without_continent)
            for name in branch_file_names[:5]
        ]
        staged_files.append(("branch28", run_id, branch_file_names[5], last_content))
    staged_files += [
        ("branch28", 23, name, csv_without_continent)
        for name in branch_file_names[:5] * 2
    ]
    rng.shuffle(staged_files)
    return [
        dict(zip(("layout", "run_id", "file_name", "content"), file))
        | {
            "file_id": file_id,
            "run_date": DAYS[0],
            "landed_at": make_timestamp(DAYS[1], 600 * rng.randrange(30)),
        }
        for file_id, file in enumerate(staged_files)
    ]


def _generate_forecast_history(rng: random.Random) -> list[dict]:
    valid_coords = [
        (10.5, 179.9),
        (10.4, -179.95),
        (11.2, -180.0),
        (89.9, 5.0),
        (89.95, -170.0),
        (0.0, 0.0),
        (-0.3, -0.2),
    ]
    invalid_coords = [(None, 3.0), (95.0, 3.0), (1.0, 200.0)]
    values_by_column = {
        "hour": [
            "00:00:00",
            "02:30:00",
            "03:00:00",
            "06:00:01",
            "09:00:00",
            "12:00:00",
            "18:00:00",
            "23:59:59",
        ],
        "temperature": [
            -90.0,
            -5.5,
            -0.01,
            0.0,
            2.99,
            3.0,
            5.1,
            8.1,
            29.99,
            30.0,
            35.25,
            60.0,
            290.15,
            None,
        ],
        "temp_min": [1.0, 5.0, None],
        "temp_max": [1.0, 4.0, 1e21, None],
        "humidity": [-1, 0, 50, 100, 101, None],
        "pressure": [990, 1013, None],
        "clouds_all": [0, 80, None],
        "weathercode": [199, 200, 500, 699, 700, 800, None],
        "weather_main": ["Rain", "rain", "Clear", "ｚ", "𠮟", "", None],
        "weather_description": ['a "b", c', " padded ", None],
        "windspeed": [-1.0, 0.0, 3.5, 9.0, 120.0, 121.0, None],
        "winddirection": [-1, 0, 22, 23, 180, 337, 338, 360, 361, None],
        "windgust": [0.5, 7.0, None],
        "pop": [-0.1, 0.0, 0.4, 1.0, 1.2, None],
        "sys_pod": ["d", "n", None],
        "country": CODES,
        "continent": ["Europe", "europe", "North America", "unknown", "Ü/=%", "", None],
    }
    rows = []
    for row_id in rng.sample(range(10_000), 3500):
        city_idx = rng.randrange(len(CITIES) + 1)
        run_id = rng.randrange(12)
        run_date = DAYS[0] + dt.timedelta(days=run_id // 2 - 1)
        latitude, longitude = (
            rng.choice(invalid_coords)
            if rng.random() < 0.002
            else valid_coords[city_idx % len(valid_coords)]
        )
        rows.append(
            {column: rng.choice(values) for column, values in values_by_column.items()}
            | {
                "row_id": row_id,
                "run_id": run_id,
                "run_date": run_date,
                "city": [*CITIES, None][city_idx],
            }
            | {
                "loaded_at": make_timestamp(
                    run_date, rng.choice([9000, 86399.5, 86400, 200_000])
                )
            }
            | {
                "date": run_date + dt.timedelta(days=rng.randrange(-1, 4)),
                "latitude": latitude,
                "longitude": longitude,
            }
            | {"sunrise": "1970-01-01 00:00:00", "sunset": "2024-03-10 02:30:00"}
        )
    return rows + rng.choices(rows, k=200)


def _build_continent_lookup(key_column: str, mappings: list[tuple]) -> list[dict]:
    return [
        {"line_no": -n, key_column: value, "continent": continent}
        for n, (value, continent) in enumerate(mappings[::-1])
    ]


def build_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    continents_by_code = [
        ("NO", "Europe"),
        ("NA", "Africa"),
        ("CO", "Africa"),
        ("TW", "Asia"),
        ("TW", "Oceania"),
        ("TW", "Asia"),
        ("NU", None),
        ("NU", "Oceania"),
        (" XX", "Asia"),
        (None, "Asia"),
    ]
    continents_by_name = [
        ("Norland", "Europe"),
        ("Côte d'Or", "Africa"),
        ("A  B", "North America"),
        ("A  B", None),
        ("Twice & Again", "Asia"),
        ("Twice & Again", "Asia"),
        ("Twice & Again", "Oceania"),
        ("ΟΔΟΣ İki", "South America"),
        ("Icefield", "Antarctica"),
        ("Lowcase", "asia"),
        (None, "Asia"),
    ]
    country_stats = [
        ("Norland", "NO", 5000),
        ("Côte d'Or", "NA", 0),
        ("Twice & Again", "TW", None),
    ]
    country_stats += [("A  B", "NU", 9), ("Z", "XX", 1)]
    return _generate_pages_and_responses(rng) | {
        "staged_files": _generate_staged_files(rng),
        "forecast_history": _generate_forecast_history(rng),
        "continent_by_code": _build_continent_lookup("cca2", continents_by_code),
        "continent_by_name": _build_continent_lookup("country", continents_by_name),
        "country_stats": [
            {
                "place": n,
                "country": name,
                "cca2": code,
                "pop2024": population,
                "area": n / 3,
                "un_member": bool(n % 2),
            }
            for n, (name, code, population) in enumerate(country_stats)
        ],
    }
