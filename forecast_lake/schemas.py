"""Explicit schemas for every dataset.

No job infers a schema: inference turns the country code ``NA`` into null and the name ``0450``
into a number.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def concat(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas into one schema."""
    return StructType([field for schema in schemas for field in schema])


def with_max_length(schema: StructType, **max_lengths: int) -> StructType:
    """Return ``schema`` with ``max_length`` metadata, in characters, on the given string columns."""
    return StructType(
        [
            (
                StructField(
                    field.name,
                    field.dataType,
                    metadata={"max_length": max_lengths[field.name]},
                )
                if field.name in max_lengths
                else field
            )
            for field in schema
        ]
    )


def with_time_of_day(schema: StructType, column_name: str) -> StructType:
    """Return ``schema`` with a string column marked as ``HH:mm:ss``, so databases store it as a time type."""
    time_field = StructField(column_name, TEXT, metadata={"time_of_day": True})
    return StructType(
        [time_field if field.name == column_name else field for field in schema]
    )


def is_time_of_day(field: StructField) -> bool:
    """Return whether the column was marked by :func:`with_time_of_day`."""
    return field.metadata.get("time_of_day", False)


def max_length(field: StructField) -> int | None:
    """Return a string column's maximum length in characters, or None if it has no limit."""
    return field.metadata.get("max_length")


# Raw landing tables.

RUN = columns(run_id=LONG, run_date=DATE)
HTTP_RESPONSE = columns(fetched_at=TIMESTAMP, status=INT, body=TEXT, error=TEXT)

INDEX_PAGES = concat(RUN, HTTP_RESPONSE)
CITY_PAGES = concat(columns(page_id=LONG), RUN, columns(slug=TEXT), HTTP_RESPONSE)
FORECAST_RESPONSES = concat(
    columns(response_id=LONG), RUN, columns(city=TEXT, cnt=INT), HTTP_RESPONSE
)
CITY_LISTINGS = concat(RUN, columns(country=TEXT, city=TEXT, population=TEXT))
STAGED_FILES = concat(
    columns(file_id=LONG),
    RUN,
    columns(layout=TEXT, file_name=TEXT, landed_at=TIMESTAMP, content=TEXT),
)

# The three versions of the forecast table.

BASIC_FORECAST = columns(
    city=TEXT,
    date=DATE,
    hour=TEXT,
    temperature=DOUBLE,
    windspeed=DOUBLE,
    winddirection=DOUBLE,
    weathercode=INT,
)
RELATIONAL_FORECAST = with_time_of_day(
    with_max_length(BASIC_FORECAST, city=255), "hour"
)
CONTINENT_FORECAST = concat(BASIC_FORECAST, columns(country=TEXT, continent=TEXT))

WIDE_VALUES = columns(
    temperature=DOUBLE,
    feels_like=DOUBLE,
    temp_min=DOUBLE,
    temp_max=DOUBLE,
    pressure=INT,
    sea_level=INT,
    grnd_level=INT,
    humidity=INT,
    weathercode=INT,
    weather_main=TEXT,
    weather_description=TEXT,
    weather_icon=TEXT,
    clouds_all=INT,
    windspeed=DOUBLE,
    winddirection=INT,
    windgust=DOUBLE,
    visibility=INT,
    pop=DOUBLE,
    sys_pod=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    country=TEXT,
    sunrise=TEXT,
    sunset=TEXT,
    continent=TEXT,
)
WIDE_FORECAST = concat(columns(city=TEXT, date=TEXT, hour=TEXT), WIDE_VALUES)

# The long-term history table stores the wide columns, with ``date`` typed as DATE.
STORED_FORECAST = concat(columns(city=TEXT, date=DATE, hour=TEXT), WIDE_VALUES)
FORECAST_HISTORY = concat(
    columns(row_id=LONG), RUN, columns(loaded_at=TIMESTAMP), STORED_FORECAST
)

# Manually maintained lookup tables.

CONTINENT_BY_CODE = columns(line_no=LONG, cca2=TEXT, continent=TEXT)
CONTINENT_BY_NAME = columns(line_no=LONG, country=TEXT, continent=TEXT)
COUNTRY_STATS = columns(
    place=LONG,
    pop1980=LONG,
    pop2000=LONG,
    pop2010=LONG,
    pop2023=LONG,
    pop2024=LONG,
    pop2030=LONG,
    pop2050=LONG,
    country=TEXT,
    area=DOUBLE,
    land_area_km=DOUBLE,
    cca2=TEXT,
    cca3=TEXT,
    un_member=BOOLEAN,
    net_change=DOUBLE,
    growth_rate=DOUBLE,
    world_percentage=DOUBLE,
    density=DOUBLE,
    density_mi=DOUBLE,
    pop_rank=INT,
)

# Records rejected by the jobs.

REJECTS = columns(run_id=LONG, scope=TEXT, subject=TEXT, source_id=LONG, reason=TEXT)

LAKE_TABLES = {
    "index_pages": INDEX_PAGES,
    "city_pages": CITY_PAGES,
    "forecast_responses": FORECAST_RESPONSES,
    "city_listings": CITY_LISTINGS,
    "staged_files": STAGED_FILES,
    "forecast_history": FORECAST_HISTORY,
    "continent_by_code": CONTINENT_BY_CODE,
    "continent_by_name": CONTINENT_BY_NAME,
    "country_stats": COUNTRY_STATS,
}
