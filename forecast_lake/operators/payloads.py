"""Validate and flatten forecast payloads, entirely in the JVM.

A response is accepted or rejected as a whole. A missing key is invalid but an explicit null is allowed.
``from_json`` cannot distinguish the two; ``VARIANT`` can, at several times the cost. Each body therefore
takes a fast path through ``from_json``, which accepts it if all values are present and valid, and only
the remaining bodies fall back to the slow ``VARIANT`` path.

Both parse results can be stored at ingestion so that downstream jobs never parse JSON; see :func:`with_payload`.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecast_lake.functions.casts import is_finite, is_whole, matches
from forecast_lake.functions.times import (
    MAX_EPOCH,
    MIN_EPOCH,
    epoch_to_date_hour,
    epoch_to_datetime_text,
)
from forecast_lake.operators.continents import add_first_continent
from forecast_lake.operators.payload_shapes import (
    LENIENT_WIDE,
    NARROW,
    WIDE,
    Field,
    FieldType,
    PayloadSchema,
)
from forecast_lake.operators.rows import with_pushdown_barrier

# Both JSON parsers ignore content after the first value. To detect it, wrap the body in an array followed by a
# random sentinel that a body cannot forge. The body is a single value only if the second element is the sentinel.
_SENTINEL_KEY = f"seal_{secrets.randbits(64)}"
_ENVELOPE = (
    f"""concat('{{"{_SENTINEL_KEY}":[', body, ',{{"{_SENTINEL_KEY}":true}}]}}')"""
)
_IS_OBJECT = matches("body", r"\A\s*\{")
_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                      'columnNameOfCorruptRecord', 'corrupt')"""

# ``from_json`` coerces a non-string value in a string field to its JSON text, which this pattern matches.
_MAYBE_NON_STRING_PATTERN = r"\A(?:[\[{]|(?:true|false|[-+.0-9eE]++)\z)"

# Checks on values parsed by ``from_json``, which already rejects fractions and overflow in integer fields.
_FAST_PATH_CHECKS = {
    FieldType.NUMBER: is_finite,
    FieldType.INTEGER: lambda value: f"{value} IS NOT NULL",
    FieldType.EPOCH: lambda value: f"{value} >= {MIN_EPOCH} AND {value} <= {MAX_EPOCH}",
    FieldType.TEXT: lambda value: f"NOT {matches(value, _MAYBE_NON_STRING_PATTERN)}",
}

# JSON has a single number type, so 1013.0 is also a valid integer. ``VOID`` is an explicit null.
_VARIANT_TYPES = {
    FieldType.NUMBER: ("BIGINT", "DECIMAL", "DOUBLE", "VOID"),
    FieldType.INTEGER: ("BIGINT", "DECIMAL", "DOUBLE", "VOID"),
    FieldType.EPOCH: ("BIGINT", "DECIMAL", "DOUBLE"),
    FieldType.TEXT: ("STRING", "VOID"),
}
_RANGE_CHECKS = {
    FieldType.NUMBER: is_finite,
    FieldType.INTEGER: is_whole,
    FieldType.EPOCH: lambda value: is_whole(value, MIN_EPOCH, MAX_EPOCH),
}
_SOUND, _WRONG_TYPE, _MISSING = range(3)

# Payloads are stored with the first schema, whose fields are a superset of the others'.
_STORED_SCHEMAS = (LENIENT_WIDE, WIDE, NARROW)


def has_readable_status() -> Column:
    """Return whether the HTTP status is below 400, so the body can be parsed; null after a transport error."""
    return F.col("status") < 400


def is_accepted() -> Column:
    """Return whether a response passed validation."""
    return F.col("verdict") == "ok"


def validate_responses(responses: DataFrame, shape: PayloadSchema) -> DataFrame:
    """Add a ``verdict`` to each response, plus ``entries`` and ``place`` for those that are ``ok``.

    The verdict is the first match among ``transport``, ``http``, ``json``, ``no_list``,
    ``empty``, ``missing`` (a required path is absent), ``value`` (wrong type or out of range) and
    ``ok``. A stored ``payload`` is read instead of the body and then dropped.
    """
    use_stored_payload = "payload" in responses.columns and shape in _STORED_SCHEMAS
    parsed = _parse_slow_path(
        (_read_stored_payload if use_stored_payload else _parse_fast_path)(
            responses, shape
        ),
        shape,
    )
    passthrough_cols = (name for name in responses.columns if name != "payload")
    return parsed.select(
        *passthrough_cols, with_pushdown_barrier("verdict", *_accepted_values(shape))
    )


def with_payload(responses: DataFrame) -> DataFrame:
    """Add a parsed ``payload`` to store with each response, so it can be validated without reparsing.

    A fully valid body is stored as typed ``entries`` and ``place``, which Parquet writes in columnar
    form. Any other JSON object is stored as a ``VARIANT`` ``document``, since it may still be valid
    under a narrower schema.
    """
    shape = _STORED_SCHEMAS[0]
    parsed = _parse_slow_path(_parse_fast_path(responses, shape), shape)
    payload = F.struct(
        *_accepted_values(shape),
        F.expr("IF(verdict = 'ok', NULL, document) AS document"),
    )
    return parsed.select(
        *responses.columns, with_pushdown_barrier(payload.alias("payload"))
    )


def get_validation_columns(responses: DataFrame) -> list[str]:
    """Return the names of the columns that validation reads."""
    return [name for name in ("status", "body", "payload") if name in responses.columns]


def explode_narrow(validated: DataFrame) -> DataFrame:
    """Return one row per accepted entry, with its ``pos``, UTC ``date`` and ``hour``, measurements and location."""
    return _explode_entries(validated.select("*", "place.*"))


def explode_narrow_with_rejects(validated: DataFrame) -> DataFrame:
    """Like :func:`explode_narrow`, but keep ``verdict`` and emit a row of null values for each rejected response."""
    return _flatten(validated.select("*", "place.*"), F.posexplode_outer("entries"))


def explode_wide(validated: DataFrame, continents_by_code: DataFrame) -> DataFrame:
    """Like :func:`explode_narrow` for a wide schema, with sunrise and sunset as strings and a ``continent``.

    These columns are computed once per response, before its entries are exploded.
    """
    sun_times = {name: epoch_to_datetime_text(name) for name in ("sunrise", "sunset")}
    with_location = validated.select("*", "place.*").withColumns(sun_times)
    return _explode_entries(add_first_continent(with_location, continents_by_code))


def format_date_column(df: DataFrame) -> DataFrame:
    """Cast ``date`` to the ``yyyy-MM-dd`` string format used by the wide table."""
    return df.withColumn("date", F.col("date").cast("string"))


def _explode_entries(validated: DataFrame) -> DataFrame:
    return _flatten(validated, F.posexplode("entries")).drop("verdict")


def _flatten(validated: DataFrame, entries: Column) -> DataFrame:
    exploded = validated.select("*", entries.alias("pos", "entry"))
    return exploded.select("*", "entry.*", *epoch_to_date_hour("entry.dt")).drop(
        "place", "entries", "entry", "dt"
    )


def _add_columns_sequentially(df: DataFrame, **expressions: str) -> DataFrame:
    """Add each column in its own projection, so later expressions can reuse it without recomputing it."""
    for name, expression in expressions.items():
        df = df.selectExpr("*", f"{expression} AS {name}")
    return df


def _struct_type(fields: Sequence[Field]) -> str:
    """Return the SQL struct type for ``fields``. If any are optional, ``patched`` flags whether one was missing."""
    members = [f"{field.name} {field.kind.value}" for field in fields]
    if any(field.optional for field in fields):
        members.append("patched BOOLEAN")
    return f"STRUCT<{', '.join(members)}>"


def _accepted_values(shape: PayloadSchema) -> tuple[Column, Column]:
    template = "CASE WHEN verdict = 'ok' THEN IF(settled, typed_{0}, CAST(raw_{0} AS {1})) END AS {0}"
    entries_type = f"ARRAY<{_struct_type(shape.entry)}>"
    place_type = _struct_type(shape.place)
    return F.expr(template.format("entries", entries_type)), F.expr(
        template.format("place", place_type)
    )


def _read_stored_payload(responses: DataFrame, shape: PayloadSchema) -> DataFrame:
    """Read the fast-path columns from a stored payload. Fields are selected individually for nested column pruning."""
    names = [field.name for field in shape.entry] + ["patched"] * any(
        field.optional for field in shape.entry
    )
    values = ", ".join(
        f"slice(payload.entries.{name}, 1, {shape.horizon})" for name in names
    )
    required = {field.name for field in shape.entry if not field.optional}
    is_stricter_than_stored = any(
        field.optional and field.name in required for field in _STORED_SCHEMAS[0].entry
    )
    return _add_columns_sequentially(
        responses,
        typed_entries=f"CAST(arrays_zip({values}) AS ARRAY<{_struct_type(shape.entry)}>)",
        typed_place=f"struct({', '.join(f'payload.place.{field.name} AS {field.name}' for field in shape.place)})",
        settled="payload.entries.dt IS NOT NULL",
        lacking=(
            "array_contains(payload.entries.patched, true)"
            if is_stricter_than_stored
            else "false"
        ),
        document="payload.document",
    )


def _parse_fast_path(responses: DataFrame, shape: PayloadSchema) -> DataFrame:
    """Parse bodies with ``from_json``. A response is ``settled`` only if every value is known to be valid."""

    def build_struct(fields: Sequence[Field], parent: str) -> str:
        # Unlike indexing, ``get`` returns null for an empty array.
        paths = (
            re.sub(r"(.*)\[0]", r"get(\1, 0)", f"{parent}.{field.path}")
            for field in fields
        )
        members = [f"{path} AS {field.name}" for path, field in zip(paths, fields)]
        if any(field.optional for field in fields):
            members.append("false AS patched")
        return f"struct({', '.join(members)})"

    def all_valid(fields: Sequence[Field], parent: str) -> str:
        return " AND ".join(
            _FAST_PATH_CHECKS[field.kind](f"{parent}.{field.name}") for field in fields
        )

    envelope_type = f"{_SENTINEL_KEY} ARRAY<{shape.json_schema().removesuffix('>')}, {_SENTINEL_KEY}: BOOLEAN>>, corrupt STRING"
    payload = f"get(typed.{_SENTINEL_KEY}, 0)"
    has_sentinel = f"get(typed.{_SENTINEL_KEY}, 1).{_SENTINEL_KEY}"
    return _add_columns_sequentially(
        responses,
        typed=f"from_json(IF(status < 400, {_ENVELOPE}, NULL), '{envelope_type}', {_STRICT_JSON_OPTIONS})",
        typed_entries=f"transform(slice({payload}.list, 1, {shape.horizon}), e -> {build_struct(shape.entry, 'e')})",
        typed_place=build_struct(shape.place, payload),
        settled=f"""({has_sentinel} AND typed.corrupt IS NULL AND size(typed_entries) > 0
                     AND {all_valid(shape.place, "typed_place")}
                     AND forall(typed_entries, e -> {all_valid(shape.entry, "e")})) IS TRUE""",
        lacking="false",
        envelope=f"try_parse_json(IF(status < 400 AND NOT settled AND {_IS_OBJECT}, {_ENVELOPE}, NULL))",
        document=f"""IF(variant_get(envelope, '$.{_SENTINEL_KEY}[1].{_SENTINEL_KEY}') IS NULL, NULL,
                        variant_get(envelope, '$.{_SENTINEL_KEY}[0]'))""",
    )


def _parse_slow_path(responses: DataFrame, shape: PayloadSchema) -> DataFrame:
    """Validate the ``VARIANT`` document and add the ``verdict``. Numbers stay doubles until they are range-checked."""

    def build_struct(fields: Sequence[Field], parent: str) -> str:
        members = [
            f"try_variant_get({parent}, '$.{f.path}', '{'STRING' if f.kind is FieldType.TEXT else 'DOUBLE'}') AS {f.name}"
            for f in fields
        ]
        if missing_checks := [
            f"variant_get({parent}, '$.{f.path}') IS NULL" for f in fields if f.optional
        ]:
            members.append(f"{' OR '.join(missing_checks)} AS patched")
        return f"struct({', '.join(members)})"

    def get_error_code(field: Field, parent: str) -> str:
        codes_by_type = dict.fromkeys(_VARIANT_TYPES[field.kind], _SOUND) | {
            "": _SOUND if field.optional else _MISSING
        }
        map_args = ", ".join(
            f"'{name}', {code}" for name, code in codes_by_type.items()
        )
        actual_type = f"substring_index(schema_of_variant(variant_get({parent}, '$.{field.path}')), '(', 1)"
        return f"coalesce(try_element_at(map({map_args}), coalesce({actual_type}, '')), {_WRONG_TYPE})"

    def get_max_error_code(fields: Sequence[Field], parent: str) -> str:
        return (
            f"greatest({', '.join(get_error_code(field, parent) for field in fields)})"
        )

    def all_in_range(fields: Sequence[Field], parent: str) -> str:
        return " AND ".join(
            _RANGE_CHECKS[f.kind](f"{parent}.{f.name}")
            for f in fields
            if f.kind in _RANGE_CHECKS
        )

    return _add_columns_sequentially(
        responses,
        items=f"slice(try_variant_get(document, '$.list', 'ARRAY<VARIANT>'), 1, {shape.horizon})",
        fault=f"""greatest({get_max_error_code(shape.place, "document")},
                           array_max(transform(items, e -> {get_max_error_code(shape.entry, "e")})))""",
        raw_entries=f"IF(fault = {_SOUND}, transform(items, e -> {build_struct(shape.entry, 'e')}), NULL)",
        raw_place=f"IF(fault = {_SOUND}, {build_struct(shape.place, 'document')}, NULL)",
        verdict=f"""CASE WHEN settled THEN IF(lacking, 'missing', 'ok')
                         WHEN status IS NULL THEN 'transport'
                         WHEN status >= 400 THEN 'http'
                         WHEN document IS NULL THEN 'json'
                         WHEN items IS NULL THEN 'no_list'
                         WHEN size(items) = 0 THEN 'empty'
                         WHEN fault = {_MISSING} THEN 'missing'
                         WHEN fault = {_WRONG_TYPE} OR NOT ({all_in_range(shape.place, "raw_place")})
                              OR exists(raw_entries, e -> NOT ({all_in_range(shape.entry, "e")})) THEN 'value'
                         ELSE 'ok' END""",
    )
