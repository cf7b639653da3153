"""Load tasks: ingest delivered CSV files into typed tables and record every rejection."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecast_lake import schemas
from forecast_lake.functions.casts import TIME_OF_DAY_PATTERN, strict_cast
from forecast_lake.operators.continents import ABSENT_CONTINENT
from forecast_lake.operators.records import (
    OnError,
    bad_records,
    bind_by_name,
    bind_by_position,
    validate_records,
    filter_loadable_records,
    count_records_per_file,
)
from forecast_lake.operators.rows import add_column_if_missing, union_by_name
from forecast_lake.sinks.loading import load_records
from forecast_lake.sinks.tables import publish
from forecast_lake.sinks.targets import open_sql_table, open_target
from forecast_lake.sources.csv_files import MAX_DOCUMENT_BYTES, scan_documents
from forecast_lake.sources.lake import read_staged
from forecast_lake.workspace import new_temp_path, scratch_tables


@dataclass(frozen=True)
class FileLayout:
    """The schema, parsing rules and error handling for one type of input file."""

    name: str
    schema: StructType
    on_error: OnError
    by_name: bool = False
    patterns: Mapping[str, str] | None = None

    def files(self, spark: SparkSession, lake: str) -> DataFrame:
        return read_staged(spark, lake, self.name).select(
            "file_id", "run_id", "content"
        )

    def records(self, files: DataFrame) -> DataFrame:
        """Parse ``files`` into typed, validated records."""
        bind = bind_by_name if self.by_name else bind_by_position
        return validate_records(
            bind(files, self.schema.names), self.schema, self.patterns
        )

    def scan(
        self,
        spark: SparkSession,
        paths: str | list[str],
        max_bytes: int = MAX_DOCUMENT_BYTES,
    ) -> DataFrame:
        """Read files of any size from storage as typed, validated records."""
        return self.records(scan_documents(spark, paths, max_bytes))


BASIC_FILES = FileLayout(
    "load7",
    schemas.RELATIONAL_FORECAST,
    OnError.SKIP_FILE,
    by_name=True,
    patterns={"hour": TIME_OF_DAY_PATTERN},
)
CONTINENT_FILES = FileLayout("load9", schemas.CONTINENT_FORECAST, OnError.SKIP_FILE)
WIDE_FILES = FileLayout("load28", schemas.WIDE_FORECAST, OnError.SKIP_RECORD)


def load_relational_table(
    spark: SparkSession, lake: str, out: str | None = None
) -> DataFrame:
    """Append the seven-column files to a relational table by column name, all or nothing per file.

    A file is rejected if a column is missing, or if any record has an invalid field count, number, date or hour,
    or a city name that is too long. Rejection reasons go to ``<out>/quarantine``. Returns the table.
    """
    out = out or new_temp_path(spark, "load")
    records = BASIC_FILES.records(BASIC_FILES.files(spark, lake))
    target = open_sql_table(spark, out, BASIC_FILES.schema)
    load_records(records, target, f"{out}/quarantine", BASIC_FILES.on_error)
    return target.read()


def _bulk_load(
    spark: SparkSession, lake: str, layout: FileLayout, out: str | None
) -> DataFrame:
    out = out or new_temp_path(spark, "load")
    target = open_target(spark, out, layout.schema)
    # Staging compacts many small files into a few large ones, preserving each file's raw text.
    staged = publish(layout.files(spark, lake), f"{out}/stage")
    load_records(layout.records(staged), target, f"{out}/quarantine", layout.on_error)
    return target.read()


def bulk_load_skip_file(
    spark: SparkSession, lake: str, out: str | None = None
) -> DataFrame:
    """Stage and load the nine-column files by position, skipping any file that contains a bad record.

    Bad records have an invalid field count, number or date, and are listed in ``<out>/quarantine``. Files are
    not deduplicated, so one delivered twice is loaded twice. Returns the table.
    """
    return _bulk_load(spark, lake, CONTINENT_FILES, out)


def bulk_load_skip_rows(
    spark: SparkSession, lake: str, out: str | None = None
) -> DataFrame:
    """Stage and load the 28-column files by position, dropping only the bad records.

    Bad records have an invalid field count or number. They go to ``<out>/quarantine``, so the loaded and
    quarantined counts add up to the input count. Returns the table.
    """
    return _bulk_load(spark, lake, WIDE_FILES, out)


def load_large_file(
    spark: SparkSession, file: str, out: str, batch: str | None = None
) -> DataFrame:
    """Load one 28-column file of any size using the rules of :func:`bulk_load_skip_rows`, and return the table.

    The file is read in place by parallel tasks. Each record, whether in the table or in ``<out>/quarantine``,
    keeps its ``record_no``: its 1-based position after the header, excluding empty lines.
    """
    target = open_target(
        spark,
        out,
        schemas.concat(schemas.columns(record_no=schemas.LONG), WIDE_FILES.schema),
    )
    load_records(
        WIDE_FILES.scan(spark, file, max_bytes=0),
        target,
        f"{out}/quarantine",
        WIDE_FILES.on_error,
        batch,
    )
    return target.read()


def bulk_load_report(spark: SparkSession, lake: str) -> DataFrame:
    """Report how many records a bulk load reads, rejects and loads per file.

    A bulk load succeeds even when it skips every record, so use this report to detect that. A file's ``state`` is
    ``empty``, ``loaded``, ``partial`` or ``failed``.
    """

    def build_report(layout: FileLayout) -> DataFrame:
        load_condition = (
            "records_bad = 0" if layout.on_error is OnError.SKIP_FILE else "true"
        )
        return count_records_per_file(
            layout.records(layout.files(spark, lake))
        ).selectExpr(
            "file_id",
            f"'{layout.name}' AS layout",
            "records_read",
            "records_bad",
            "first_bad",
            f"IF({load_condition}, records_read - records_bad, 0) AS records_loaded",
        )

    state = """CASE WHEN records_read = 0 THEN 'empty'
                    WHEN records_bad = 0 THEN 'loaded'
                    WHEN records_loaded = 0 THEN 'failed'
                    ELSE 'partial' END"""
    return union_by_name(map(build_report, (CONTINENT_FILES, WIDE_FILES))).withColumn(
        "state", F.expr(state)
    )


def unify_table_versions(
    spark: SparkSession, lake: str, out: str | None = None
) -> DataFrame:
    """Load files of all three schema versions into one 28-column table, applying each version's own rules.

    ``layout`` identifies a row's source version. Columns missing from that version are null, except ``continent``,
    which defaults to ``Unknown``. Invalid dates in wide rows become null.
    """
    out = out or new_temp_path(spark, "unify")
    layouts = (BASIC_FILES, CONTINENT_FILES, WIDE_FILES)
    with scratch_tables(spark) as save_temp:
        validated = [
            save_temp(layout.records(layout.files(spark, lake)), layout.name)
            for layout in layouts
        ]
        quarantined = publish(
            union_by_name(map(bad_records, validated)), f"{out}/quarantine"
        )
        rows = union_by_name(
            _widen(
                filter_loadable_records(records, quarantined, layout.on_error), layout
            )
            for layout, records in zip(layouts, validated)
        )
        return publish(
            rows.select("layout", *schemas.WIDE_FORECAST.names), f"{out}/forecasts"
        )


def _widen(df: DataFrame, layout: FileLayout) -> DataFrame:
    column_exprs = {
        "layout": F.lit(layout.name),
        "winddirection": F.col("winddirection").cast("double"),
    }
    if layout.schema["date"].dataType == schemas.TEXT:
        column_exprs["date"] = F.expr(strict_cast("date", schemas.DATE))
    return add_column_if_missing(
        df.withColumns(column_exprs), "continent", ABSENT_CONTINENT
    )
