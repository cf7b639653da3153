"""Forecast payload schemas: the JSON paths, types and number of entries that each load reads."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, replace
from enum import Enum


class FieldType(Enum):
    """The expected type of a JSON value. Each member's value is the SQL type it is loaded as."""

    NUMBER = "DOUBLE"
    INTEGER = "INT"
    EPOCH = "BIGINT"
    TEXT = "STRING"


@dataclass(frozen=True)
class Field:
    """A column and its JSON path. The key is required unless optional; all types except epochs are nullable."""

    name: str
    path: str
    kind: FieldType
    optional: bool = False


@dataclass(frozen=True)
class PayloadSchema:
    """The fields read from each of the first ``horizon`` entries of ``list``, and from ``city``."""

    horizon: int
    entry: tuple[Field, ...]
    place: tuple[Field, ...]

    def with_optional(self, *names: str) -> PayloadSchema:
        """Return a copy of this schema in which only the named entry fields are optional."""
        return replace(
            self, entry=tuple(replace(f, optional=f.name in names) for f in self.entry)
        )

    def json_schema(self) -> str:
        """Return the SQL type of a payload, pruned to this schema's paths."""
        paths = {f"list[0].{field.path}": field.kind for field in self.entry}
        return _nested_type(paths | {field.path: field.kind for field in self.place})


def _nested_type(paths: dict[str, FieldType]) -> str:
    if "" in paths:
        return paths[""].value
    children = defaultdict(dict)
    for path, field_type in paths.items():
        segment, _, rest = path.partition(".")
        children[segment][rest] = field_type
    members = (
        (
            f"`{segment[:-3]}`: ARRAY<{_nested_type(child_paths)}>"
            if segment.endswith("[0]")
            else f"`{segment}`: {_nested_type(child_paths)}"
        )
        for segment, child_paths in children.items()
    )
    return f"STRUCT<{', '.join(members)}>"


# Mappings from the forecast API's payload keys to output columns.
NARROW = PayloadSchema(
    horizon=5,
    entry=(
        Field("dt", "dt", FieldType.EPOCH),
        Field("temperature", "main.temp", FieldType.NUMBER),
        Field("windspeed", "wind.speed", FieldType.NUMBER),
        Field("winddirection", "wind.deg", FieldType.NUMBER),
        Field("weathercode", "weather[0].id", FieldType.INTEGER),
    ),
    place=(
        Field("latitude", "city.coord.lat", FieldType.NUMBER),
        Field("longitude", "city.coord.lon", FieldType.NUMBER),
        Field("country", "city.country", FieldType.TEXT),
    ),
)

WIDE = PayloadSchema(
    horizon=40,
    entry=(
        Field("dt", "dt", FieldType.EPOCH),
        Field("temperature", "main.temp", FieldType.NUMBER),
        Field("feels_like", "main.feels_like", FieldType.NUMBER),
        Field("temp_min", "main.temp_min", FieldType.NUMBER),
        Field("temp_max", "main.temp_max", FieldType.NUMBER),
        Field("pressure", "main.pressure", FieldType.INTEGER),
        Field("sea_level", "main.sea_level", FieldType.INTEGER),
        Field("grnd_level", "main.grnd_level", FieldType.INTEGER),
        Field("humidity", "main.humidity", FieldType.INTEGER),
        Field("weathercode", "weather[0].id", FieldType.INTEGER),
        Field("weather_main", "weather[0].main", FieldType.TEXT),
        Field("weather_description", "weather[0].description", FieldType.TEXT),
        Field("weather_icon", "weather[0].icon", FieldType.TEXT),
        Field("clouds_all", "clouds.all", FieldType.INTEGER),
        Field("windspeed", "wind.speed", FieldType.NUMBER),
        Field("winddirection", "wind.deg", FieldType.INTEGER),
        Field("windgust", "wind.gust", FieldType.NUMBER),
        Field("visibility", "visibility", FieldType.INTEGER),
        Field("pop", "pop", FieldType.NUMBER),
        Field("sys_pod", "sys.pod", FieldType.TEXT),
    ),
    place=(
        *NARROW.place,
        Field("sunrise", "city.sunrise", FieldType.EPOCH),
        Field("sunset", "city.sunset", FieldType.EPOCH),
    ),
)

# The API omits these fields when it has no value for them.
LENIENT_WIDE = WIDE.with_optional("windgust", "visibility", "sea_level", "grnd_level")
