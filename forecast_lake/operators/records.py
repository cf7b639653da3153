"""Parse CSV files stored as ``file_id`` and ``content`` rows, and validate their records against a table schema.

The readers return one row per record after the header, with the file's other columns and:

* ``record_no``: the record's 1-based position in its file;
* ``fields``: all of its fields, untrimmed, with empty fields as null;
* ``problem``: the reason it cannot be loaded, or null;
* one string column per requested name, null if the field is empty or missing.

A file with no records keeps one row with null ``fields``, so it still appears in reports.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecast_lake.functions.casts import matches, strict_cast
from forecast_lake.functions.csv_text import first_record, split_fields, split_records
from forecast_lake.functions.text import empty_as_null
from forecast_lake.operators.joins import broadcast_if_small
from forecast_lake.operators.partitions import explode_skewed
from forecast_lake.operators.rows import with_pushdown_barrier
from forecast_lake.schemas import TEXT, max_length

_RECORDS_PER_PIECE = 1000
OVERSIZED_BYTES = 4 * 1024 * 1024


class OnError(Enum):
    """Whether a bad record causes a load to skip the whole file or only that record."""

    SKIP_FILE = "skip_file"
    SKIP_RECORD = "skip_record"


def header_fields() -> Column:
    """Return the column names in a file's header, or null for a blank file."""
    return split_fields(first_record("content"))


def missing_columns(names: Sequence[str], header: Column | str) -> Column:
    """Return the ``names`` missing from ``header``, or null for a blank file."""
    return F.array_except(F.lit(list(names)), header)


def explode_records(files: DataFrame) -> DataFrame:
    """Explode each file's ``content`` into one row per record, with ``record_no`` and ``fields``.

    Input with a ``records_before`` column consists of file chunks that are already distributed, so it is not shuffled.
    """

    def explode_content(files: DataFrame) -> DataFrame:
        data_records = F.slice(split_records("content"), 2, 2**31 - 2)
        return files.select(
            "*", F.posexplode_outer(data_records).alias("record_no", "record")
        ).drop("content")

    if "records_before" in files.columns:
        records = (
            explode_content(files)
            .withColumn("record_no", F.expr("records_before + record_no"))
            .drop("records_before")
        )
    else:
        # Splitting into records is cheap. Repartition oversized files afterwards to parallelize the remaining work.
        is_oversized = F.octet_length("content") > OVERSIZED_BYTES
        records = explode_skewed(
            files,
            explode_content,
            is_oversized,
            "file_id",
            F.expr(f"record_no DIV {_RECORDS_PER_PIECE}"),
        )
    fields = F.transform(split_fields("record"), empty_as_null).alias("fields")
    return (
        records.select("*", with_pushdown_barrier(fields))
        .withColumn("record_no", F.expr("record_no + 1L"))
        .drop("record")
    )


def bind_by_position(files: DataFrame, names: Sequence[str]) -> DataFrame:
    """Read records, mapping fields to ``names`` by position. The header is skipped regardless of its content."""
    problem = f"""CASE WHEN fields IS NULL THEN 'no_records'
                       WHEN size(fields) != {len(names)} THEN 'field_count' END"""
    values = (f"get(fields, {index}) AS `{name}`" for index, name in enumerate(names))
    return explode_records(files).selectExpr("*", f"{problem} AS problem", *values)


def bind_by_name(files: DataFrame, names: Sequence[str]) -> DataFrame:
    """Read records, mapping fields by exact header name in any order. Duplicate names use the first occurrence."""
    positions = ", ".join(
        f"int(array_position(header, '{name}')) - 1 AS `{name}`" for name in names
    )
    with_header = files.withColumn("header", header_fields()).select(
        "*",
        F.expr(f"struct({positions}) AS positions"),
        (F.array_size(missing_columns(names, "header")) > 0).alias("lacks_column"),
        F.array_size("header").alias("width"),
    )
    problem = """CASE WHEN lacks_column THEN 'missing_column'
                      WHEN fields IS NULL THEN 'no_records'
                      WHEN size(fields) != width THEN 'field_count' END"""
    values = (f"get(fields, positions.`{name}`) AS `{name}`" for name in names)
    records = explode_records(with_header).selectExpr(
        "*", f"{problem} AS problem", *values
    )
    return records.drop("header", "positions", "lacks_column", "width")


def validate_records(
    records: DataFrame, schema: StructType, patterns: Mapping[str, str] | None = None
) -> DataFrame:
    """Cast string columns to the types in ``schema`` and set ``problem`` to each record's first error.

    String columns accept any value unless the schema limits their length or ``patterns`` specifies a
    regex. ``fields`` is retained only for bad records.
    """
    error_clauses = []
    for field in schema:
        name = field.name
        if field.dataType != TEXT:
            error_clauses.append(
                f"WHEN `{name}` IS NOT NULL AND `typed_{name}` IS NULL THEN 'bad_{name}'"
            )
        if limit := max_length(field):
            error_clauses.append(f"WHEN length(`{name}`) > {limit} THEN 'long_{name}'")
        if patterns and name in patterns:
            error_clauses.append(
                f"WHEN NOT {matches(f'`{name}`', patterns[name])} THEN 'bad_{name}'"
            )
    passthrough_cols = [
        name for name in records.columns if name not in (*schema.names, "problem")
    ]
    cast_exprs = (
        f"{strict_cast(f'`{f.name}`', f.dataType)} AS `typed_{f.name}`" for f in schema
    )
    checked = records.selectExpr("*", *cast_exprs).selectExpr(
        *passthrough_cols,
        *(f"`typed_{name}` AS `{name}`" for name in schema.names),
        f"CASE WHEN problem IS NOT NULL THEN problem {' '.join(error_clauses)} END AS problem",
    )
    return checked.withColumn("fields", F.expr("IF(problem IS NULL, NULL, fields)"))


def bad_records(checked: DataFrame) -> DataFrame:
    """Return the rows to quarantine: bad records and files rejected for an invalid header."""
    invalid = checked.filter(F.col("problem") != "no_records")
    return invalid.select("file_id", "record_no", "problem", "fields")


def filter_valid_records(checked: DataFrame) -> DataFrame:
    """Return the records that passed validation, regardless of other records in the same file."""
    return checked.filter(F.col("problem").isNull()).drop("problem", "fields")


def filter_loadable_records(
    checked: DataFrame, quarantined: DataFrame, on_error: OnError
) -> DataFrame:
    """Return the records to load under ``on_error``. ``quarantined`` is the materialized output of :func:`bad_records`."""
    if on_error is OnError.SKIP_RECORD:
        return filter_valid_records(checked)
    rejected_files = broadcast_if_small(quarantined.select("file_id").distinct())
    return filter_valid_records(checked).join(rejected_files, "file_id", "left_anti")


def count_records_per_file(checked: DataFrame, *keys: str) -> DataFrame:
    """Return ``records_read``, ``records_bad`` and the first bad record's number (``first_bad``) for each file."""
    bad_record_no = F.when(F.col("problem").isNotNull(), F.col("record_no"))
    return checked.groupBy("file_id", *keys).agg(
        F.count("record_no").alias("records_read"),
        F.count(bad_record_no).alias("records_bad"),
        F.min(bad_record_no).alias("first_bad"),
    )
