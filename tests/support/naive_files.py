"""Reference implementation of staged CSV parsing and loading, using the standard library."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
from decimal import Decimal

from forecast_lake import schemas

LAYOUTS = {
    "load7": schemas.BASIC_FORECAST,
    "load9": schemas.CONTINENT_FORECAST,
    "load28": schemas.WIDE_FORECAST,
}


def records(content):
    return [record for record in csv.reader(io.StringIO(content, newline="")) if record]


def get_staged_files(lake, layout):
    return sorted(
        (file for file in lake["staged_files"] if file["layout"] == layout),
        key=lambda f: f["file_id"],
    )


def read_header(file):
    return next(iter(records(file["content"])), [])


def by_name(file, columns):
    """Yield string rows with columns matched by header name. Missing columns and fields are null."""
    header, *data_records = records(file["content"]) or [[]]
    for record in data_records:
        values = dict(reversed(list(zip(header, record + [""] * len(header)))))
        yield {"file_id": file["file_id"]} | {
            name: values.get(name) or None for name in columns
        }


def cast_value(text, data_type):
    if text == "" or data_type == schemas.TEXT:
        return text or None
    if data_type == schemas.DATE:
        return _parse_strict(dt.date, text)
    if set(text) - set("0123456789+-.eE") or not math.isfinite(float(text)):
        raise ValueError(text)
    if data_type == schemas.DOUBLE:
        return float(text)
    if not -(2**31) <= Decimal(text) < 2**31 or Decimal(text) != int(Decimal(text)):
        raise ValueError(text)
    return int(Decimal(text))


def _parse_strict(target_type, text):
    value = target_type.fromisoformat(text)
    if value.isoformat() != text or (target_type is dt.time and len(text) != 8):
        raise ValueError(text)
    return value


def parse_typed_records(file):
    """Yield a typed row for each record after the header, or None if the record is invalid."""
    schema = LAYOUTS[file["layout"]]
    is_relational = file["layout"] == "load7"
    columns = read_header(file) if is_relational else schema.names
    for record_no, record in enumerate(records(file["content"])[1:], 1):
        try:
            if len(record) != len(columns):
                raise ValueError(record)
            row = {
                field.name: cast_value(
                    record[columns.index(field.name)], field.dataType
                )
                for field in schema
            }
            if is_relational:
                _parse_strict(dt.time, row["hour"] or "00:00:00")
                if len(row["city"] or "") > 255:
                    raise ValueError(record)
        except ValueError:
            yield None
        else:
            yield row | {
                "file_id": file["file_id"],
                "record_no": record_no,
                "layout": file["layout"],
            }


def expected_loaded_rows(file):
    rows = list(parse_typed_records(file))
    return (
        [row for row in rows if row] if file["layout"] == "load28" or all(rows) else []
    )


def load(lake, layout):
    return [
        row
        for file in get_staged_files(lake, layout)
        for row in expected_loaded_rows(file)
    ]
