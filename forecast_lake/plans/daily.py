"""Daily load of landed pages and responses into the forecast table.

The job has four variants, which differ in their country limit, handling of malformed pages,
output schema and write method.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecast_lake import schemas
from forecast_lake.formats import CSV
from forecast_lake.functions.text import empty_as_null
from forecast_lake.operators import pages
from forecast_lake.operators.answers import (
    REQUEST_KEY,
    join_latest_responses,
    count_listings,
    explode_by_listing,
    get_rejected_responses,
)
from forecast_lake.operators.continents import (
    join_continent_by_code,
    join_continent_by_name,
    route_by_continent,
)
from forecast_lake.operators.joins import anti_join, prefilter_by_keys
from forecast_lake.operators.payload_shapes import NARROW, WIDE, PayloadSchema
from forecast_lake.operators.payloads import (
    format_date_column,
    is_accepted,
    explode_narrow,
    explode_wide,
)
from forecast_lake.operators.records import OnError
from forecast_lake.operators.rejects import to_rejects
from forecast_lake.operators.rows import union_by_name
from forecast_lake.plans.steps import StepCheckpoints, log_step
from forecast_lake.sinks.loading import load_records
from forecast_lake.sinks.tables import Target, resolve_batch_name
from forecast_lake.sinks.targets import open_sql_table, open_target
from forecast_lake.sources.csv_files import scan_records
from forecast_lake.sources.lake import read_table
from forecast_lake.workspace import materialize, new_temp_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadVariant:
    """Configuration for one variant of the daily load.

    Attributes:
        schema: the target schema; may contain forecast columns, ``run_id`` and ``run_date``.
        open_table: opens the target table given a session, an output directory and the schema.
        countries: the number of rows to take from the top of the index, or None for all.
        strict: whether a malformed city page, or a transport error fetching one, fails its run.
        wide: whether cities are routed by continent and payloads are parsed in full.
        on_error: if set, rows are staged as CSV and bulk-loaded with this error policy.
    """

    schema: StructType
    open_table: Callable[[SparkSession, str, StructType], Target] = open_target
    countries: int | None = None
    strict: bool = False
    wide: bool = False
    on_error: OnError | None = None

    @property
    def shape(self) -> PayloadSchema:
        return WIDE if self.wide else NARROW

    @property
    def has_continent(self) -> bool:
        return "continent" in self.schema.names

    @property
    def city_limit(self) -> int | None:
        return schemas.max_length(self.schema["city"])

    def keeping(self, run_column: str) -> LoadVariant:
        """Return a copy of this variant with ``run_id`` or ``run_date`` prepended to its schema."""
        return replace(self, schema=StructType([schemas.RUN[run_column], *self.schema]))


FIRST_COUNTRY = LoadVariant(
    schemas.RELATIONAL_FORECAST, open_sql_table, countries=1, strict=True
)
THIRTY_COUNTRIES = LoadVariant(
    schemas.BASIC_FORECAST, open_sql_table, countries=30, strict=True
)
WITH_CONTINENT = LoadVariant(schemas.CONTINENT_FORECAST, on_error=OnError.SKIP_FILE)
ALL_COLUMNS = LoadVariant(
    schemas.WIDE_FORECAST, wide=True, on_error=OnError.SKIP_RECORD
)


@dataclass(frozen=True)
class Lookups:
    """Continent lookup tables. Variants that need neither can use the defaults."""

    by_code: DataFrame | None = None
    by_name: DataFrame | None = None

    @classmethod
    def from_lake(cls, spark: SparkSession, lake: str, variant: LoadVariant) -> Lookups:
        return cls(
            (
                read_table(spark, lake, "continent_by_code")
                if variant.has_continent
                else None
            ),
            read_table(spark, lake, "continent_by_name") if variant.wide else None,
        )


@dataclass(frozen=True)
class LandedResponses:
    """Landed responses from both services. The index pages determine which runs are loaded."""

    index_pages: DataFrame
    city_pages: DataFrame
    responses: DataFrame

    @classmethod
    def from_lake(cls, spark: SparkSession, lake: str) -> LandedResponses:
        return cls(
            *(
                read_table(spark, lake, name)
                for name in ("index_pages", "city_pages", "forecast_responses")
            )
        )

    def of_day(self, day: dt.date) -> LandedResponses:
        """Filter to one day's runs. Pages and responses are matched by ``run_id`` to include late-arriving data."""
        index_pages = self.index_pages.filter(F.col("run_date") == day)
        related = (
            prefilter_by_keys(table, index_pages, ["run_id"])
            for table in (self.city_pages, self.responses)
        )
        return LandedResponses(index_pages, *related)


class RunFailedError(RuntimeError):
    """Raised when a run fails and ``fail_fast`` is set."""


class DailyLoad:
    """Loads one batch of runs into the variant's table, ``target``, in a single commit.

    The steps ``pages``, ``cities``, ``forecasts``, ``rejects`` and ``stage`` checkpoint their output
    under ``<out>/work/<batch>``, and ``write`` ends just before the commit. Rerunning a batch is idempotent:
    completed steps are skipped and rows are never appended twice. ``on_step`` is called after each
    completed step and may raise to abort the job.
    """

    def __init__(
        self,
        spark: SparkSession,
        variant: LoadVariant,
        out: str,
        lookups: Lookups = Lookups(),
        batch: str | None = None,
        on_step: Callable[[str], None] = log_step,
    ):
        if (variant.has_continent and lookups.by_code is None) or (
            variant.wide and lookups.by_name is None
        ):
            raise ValueError("a continent lookup that this variant needs is missing")
        self.spark = spark
        self.variant = variant
        self.target = variant.open_table(spark, out, variant.schema)
        self.lookups = lookups
        self.batch = resolve_batch_name(batch)
        self.steps = StepCheckpoints(spark, f"{out}/work/{self.batch}", on_step)

    def run(self, landed: LandedResponses, fail_fast: bool = False) -> DataFrame:
        """Load the runs, and return the failed runs, skipped pages and rejected responses.

        A failed run loads no rows and does not affect other runs. If ``fail_fast`` is set, it instead
        raises :class:`RunFailedError` before anything is loaded.
        """
        responses, rejects = self._extract(landed)
        if fail_fast and (failure := rejects.filter(F.col("scope") == "run").first()):
            raise RunFailedError(f"run {failure.run_id} failed: {failure.reason}")
        if not self.target.has_batch(self.batch):
            self._load(responses)
        return rejects

    def dry_run(self, landed: LandedResponses) -> DataFrame:
        """Run the extract steps and return the rejects without loading anything."""
        return self._extract(landed)[1]

    def cities_to_request(
        self, index_pages: DataFrame, city_pages: DataFrame
    ) -> DataFrame:
        """Run only the scraping steps, and return the cities that need a forecast."""
        return self._cities(self._visits(index_pages, city_pages))

    def run_states(self, landed: LandedResponses) -> DataFrame:
        """Return each run's state: ``failed``, ``empty`` or ``loaded``. The target must include ``run_id``."""
        page_results = self._visits(landed.index_pages, landed.city_pages)
        runs = page_results.groupBy("run_id", "run_date").agg(
            pages.first_failure(self.variant.strict).alias("failure")
        )
        loaded_counts = (
            self.target.read().groupBy("run_id").agg(F.count("*").alias("loaded_rows"))
        )
        return runs.join(loaded_counts, "run_id", "left").selectExpr(
            "run_id",
            "run_date",
            """CASE WHEN failure IS NOT NULL THEN 'failed'
                    WHEN loaded_rows IS NULL THEN 'empty'
                    ELSE 'loaded' END AS state""",
            "coalesce(loaded_rows, 0) AS loaded_rows",
        )

    def _extract(self, landed: LandedResponses) -> tuple[DataFrame, DataFrame]:
        page_results = self._visits(landed.index_pages, landed.city_pages)
        responses = self._answers(self._cities(page_results), landed.responses)
        return (
            responses,
            self.steps.once(
                "rejects", lambda: self._rejects(page_results, responses)
            ).read(),
        )

    def _visits(self, index_pages: DataFrame, city_pages: DataFrame) -> DataFrame:
        def build() -> DataFrame:
            countries = pages.select_countries(
                pages.parse_index(index_pages), self.variant.countries
            )
            if self.variant.countries is None:
                return pages.join_city_pages(countries, city_pages)
            countries = materialize(countries, "countries")
            return pages.join_city_pages(
                countries, prefilter_by_keys(city_pages, countries, pages.PAGE_KEY)
            )

        return self.steps.once("pages", build).read()

    def _cities(self, page_results: DataFrame) -> DataFrame:
        def build() -> DataFrame:
            cities = pages.list_cities(page_results, self.variant.strict)
            if self.variant.wide:
                cities = route_by_continent(
                    join_continent_by_name(cities, self.lookups.by_name)
                )
            return cities

        return self.steps.once("cities", build).read()

    def _answers(self, cities: DataFrame, responses: DataFrame) -> DataFrame:
        route_cols = ["route_continent"] if self.variant.wide else []

        def build() -> DataFrame:
            requests = count_listings(cities, "run_date", *route_cols)
            return join_latest_responses(
                requests,
                prefilter_by_keys(responses, cities, REQUEST_KEY),
                self.variant.shape,
            )

        return self.steps.once("forecasts", build, *route_cols).read()

    def _overlong(self, responses: DataFrame) -> DataFrame:
        """Return accepted responses whose city name exceeds the column's length limit. Each fails its entire run."""
        max_length = self.variant.city_limit
        return responses.filter(
            is_accepted() & (F.length("city") > max_length)
            if max_length
            else F.lit(False)
        )

    def _rejects(self, page_results: DataFrame, responses: DataFrame) -> DataFrame:
        length_rejects = to_rejects(
            self._overlong(responses), "run", "city", "response_id", "'long_city'"
        )
        rejects = [
            pages.get_page_rejects(page_results, self.variant.strict),
            get_rejected_responses(responses),
            length_rejects,
        ]
        return union_by_name(rejects).distinct()

    def _rows(self, responses: DataFrame) -> DataFrame:
        if self.variant.city_limit:
            responses = anti_join(responses, self._overlong(responses), "run_id")
        listing_responses = explode_by_listing(responses)
        if self.variant.wide:
            rows = format_date_column(
                explode_wide(listing_responses, self.lookups.by_code)
            )
        elif self.variant.has_continent:
            rows = join_continent_by_code(
                explode_narrow(listing_responses), self.lookups.by_code
            )
        else:
            rows = explode_narrow(listing_responses)
        return rows.withColumn("city", empty_as_null("city")).select(
            *self.target.schema.names
        )

    def _load(self, responses: DataFrame) -> None:
        def on_write(_: DataFrame) -> None:
            self.steps.on_step("write")

        if responses.filter(is_accepted()).isEmpty():
            log.info("batch %s has no rows to load", self.batch)
        elif self.variant.on_error is None:
            self.target.append(self._rows(responses), self.batch, on_write)
        else:
            staging_table = self.steps.once(
                "stage", lambda: self._rows(responses), file_format=CSV
            )
            records = scan_records(
                self.spark, staging_table.paths(), self.target.schema
            )
            quarantine_path = f"{self.steps.folder}/quarantine"
            load_records(
                records,
                self.target,
                quarantine_path,
                self.variant.on_error,
                self.batch,
                on_write,
            )


class LoadResult(NamedTuple):
    """The full target table after a load, and that load's rejects."""

    table: DataFrame
    rejects: DataFrame


def load_lake(
    spark: SparkSession,
    lake: str,
    variant: LoadVariant,
    out: str | None = None,
    day: dt.date | None = None,
    fail_fast: bool = False,
) -> LoadResult:
    """Append the lake's runs, or only those of ``day``, to the variant's table under ``out``.

    ``day`` is used as the batch name, so scheduler retries are idempotent. Without it, each call appends a new batch.
    """
    landed = LandedResponses.from_lake(spark, lake)
    lookups = Lookups.from_lake(spark, lake, variant)
    batch = None
    if day:
        landed = landed.of_day(day)
        # Do not mark a day as complete if no data has landed for it yet.
        batch = None if landed.index_pages.isEmpty() else day.isoformat()
    job = DailyLoad(
        spark, variant, out or new_temp_path(spark, "daily-load"), lookups, batch
    )
    rejects = job.run(landed, fail_fast)
    return LoadResult(job.target.read(), rejects)


def daily_load_first_country(
    spark: SparkSession, lake: str, out: str | None = None
) -> DataFrame:
    """Load five forecasts for each city of the first listed country into a relational table.

    Uses strict mode: a run loads nothing if its index failed, its city page is malformed or hit a transport error,
    or a city name exceeds the column's length limit. Returns the table.
    """
    return load_lake(spark, lake, FIRST_COUNTRY, out).table


def daily_load_thirty_countries(
    spark: SparkSession, lake: str, out: str | None = None, countries: int = 30
) -> DataFrame:
    """Load five forecasts for each city of the first ``countries`` countries into a warehouse table.

    Uses strict mode: a run loads nothing if its index failed, or if a selected country's page is malformed or hit a
    transport error. Index rows beyond the limit are ignored. Returns the table.
    """
    return load_lake(
        spark, lake, replace(THIRTY_COUNTRIES, countries=countries), out
    ).table


def daily_load_continent(
    spark: SparkSession, lake: str, out: str | None = None
) -> DataFrame:
    """Stage and bulk-load five forecasts for every listed city, enriched with its continent.

    Invalid city pages are skipped. Each row is loaded once per lookup row matching its country code, or once with
    no continent if there is no match. Returns the table.
    """
    return load_lake(spark, lake, WITH_CONTINENT, out).table


def daily_load_wide(
    spark: SparkSession, lake: str, out: str | None = None
) -> DataFrame:
    """Route cities by continent, then stage and bulk-load 40 forecasts of 28 columns for each.

    A city is loaded once per route matching its country name; unmatched cities are dropped. The stored continent
    is derived from the payload's country code, so it may differ from the route. Returns the table.
    """
    return load_lake(spark, lake, ALL_COLUMNS, out).table


def daily_load_rejects(
    spark: SparkSession, lake: str, out: str | None = None
) -> DataFrame:
    """Return the runs, pages and responses that the wide load would reject, without loading anything.

    ``scope`` is ``run``, ``page`` or ``response``; ``subject`` is the slug or city; and ``source_id``
    identifies the landed attempt, if any.
    """
    landed = LandedResponses.from_lake(spark, lake)
    lookups = Lookups.from_lake(spark, lake, ALL_COLUMNS)
    return DailyLoad(
        spark, ALL_COLUMNS, out or new_temp_path(spark, "daily-load"), lookups
    ).dry_run(landed)
