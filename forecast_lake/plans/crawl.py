"""Ingestion: plan requests, send them with rate limiting, and land every response or failure."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecast_lake import schemas
from forecast_lake.functions.text import slugify
from forecast_lake.functions.urls import city_page_url, forecast_url, index_url
from forecast_lake.operators.answers import REQUEST_KEY
from forecast_lake.operators.joins import prefilter_by_keys
from forecast_lake.operators.pages import select_countries, parse_index
from forecast_lake.operators.payload_shapes import WIDE
from forecast_lake.operators.sizes import shuffle_partitions
from forecast_lake.plans.daily import ALL_COLUMNS, DailyLoad, LandedResponses, Lookups
from forecast_lake.sources.fetch import land_responses
from forecast_lake.sources.lake import StorageOptions, LandedTable, read_table
from forecast_lake.sources.services import Service
from forecast_lake.sources.transports import replay_transport
from forecast_lake.workspace import materialize, new_temp_path

# Per-worker rate limit for replays, where there is no live service to overload.
REPLAYS_PER_SECOND = 50_000


class _RequestKind(NamedTuple):
    """A request type's landing table, schema, key columns, and optional id column that orders its attempts."""

    table: str
    schema: StructType
    keys: list[str]
    attempt: str | None


_INDEX = _RequestKind("index_pages", schemas.INDEX_PAGES, ["run_id"], None)
_CITY_PAGE = _RequestKind(
    "city_pages", schemas.CITY_PAGES, ["run_id", "slug"], "page_id"
)
_FORECAST = _RequestKind(
    "forecast_responses",
    schemas.concat(schemas.FORECAST_RESPONSES, schemas.columns(listings=schemas.LONG)),
    REQUEST_KEY,
    "response_id",
)


@dataclass(frozen=True)
class ResponseIngestor:
    """Ingests responses from one service into landing tables under ``folder``.

    Each URL is requested once per run, even across restarts. ``recorded`` is a previously landed table of
    the same kind; the replay transport serves the latest attempt for each request from it.
    """

    service: Service
    folder: str
    arrangement: StorageOptions = StorageOptions()

    def index_pages(
        self, runs: DataFrame, recorded: DataFrame | None = None
    ) -> DataFrame:
        """Ingest the index page for each of ``runs``, and return only those runs' pages."""
        requests = runs.select("run_id", "run_date", index_url().alias("url"))
        return self._land(_INDEX, requests, recorded).join(
            requests, "run_id", "left_semi"
        )

    def city_pages(
        self, countries: DataFrame, recorded: DataFrame | None = None
    ) -> DataFrame:
        """Ingest one page per distinct run and slug, and return all landed pages."""
        slugs = materialize(
            countries.select("run_id", "run_date", "slug").distinct(), "slugs"
        ).dropna(subset="slug")
        requests = slugs.withColumn("url", city_page_url("slug"))
        return self._land(_CITY_PAGE, requests, recorded)

    def forecasts(
        self, cities: DataFrame, num_entries: int, recorded: DataFrame | None = None
    ) -> DataFrame:
        """Ingest one forecast per run and city name, with its ``listings`` count, and return all landed forecasts."""
        self.service.require_key()
        requests = build_forecast_requests(cities).withColumns(
            {"url": forecast_url("city", num_entries), "cnt": F.lit(num_entries)}
        )
        return self._land(_FORECAST, requests, recorded)

    def forecasts_again(
        self, requests: DataFrame, retry_from_id: int, recorded: DataFrame | None = None
    ) -> DataFrame:
        """Retry each request that has no attempt with an id >= ``retry_from_id``, fetching ``cnt`` entries."""
        self.service.require_key()
        return self._land(
            _FORECAST,
            requests.withColumn("url", forecast_url("city", F.col("cnt"))),
            recorded,
            retry_from_id,
        )

    def responses(self, spark: SparkSession) -> LandedTable:
        """Return the landing table for forecast responses."""
        return self._table(spark, _FORECAST)

    def _table(self, spark: SparkSession, kind: _RequestKind) -> LandedTable:
        return LandedTable.of(
            spark, self.folder, kind.table, kind.schema, self.arrangement
        )

    def _land(
        self,
        kind: _RequestKind,
        requests: DataFrame,
        recorded: DataFrame | None,
        retry_from_id: int | None = None,
    ) -> DataFrame:
        if recorded is not None:
            latest_attempt = F.max_by(
                F.struct("status", "body", "error"), kind.attempt or "fetched_at"
            )
            recorded = recorded.groupBy(*kind.keys).agg(
                latest_attempt.alias("recorded")
            )
        table = self._table(requests.sparkSession, kind)
        land_responses(
            requests,
            self.service,
            table,
            kind.keys,
            recorded,
            id_column=kind.attempt,
            again_from=retry_from_id,
        )
        return table.read_bucketed()


def build_forecast_requests(cities: DataFrame) -> DataFrame:
    """Deduplicate a city list to one request per run and city name, with its ``run_date`` and ``listings`` count."""
    named_cities = cities.filter(F.col("city").isNotNull())
    return named_cities.groupBy(*REQUEST_KEY).agg(
        F.min("run_date").alias("run_date"), F.count("*").alias("listings")
    )


def crawl_and_load(
    job: DailyLoad,
    runs: DataFrame,
    page_ingestor: ResponseIngestor,
    forecast_ingestor: ResponseIngestor,
    recorded: LandedResponses | None = None,
    fail_fast: bool = False,
) -> DataFrame:
    """Fetch index pages, city pages and forecasts for ``runs`` in order, load them, and return the rejects.

    Only data that the job's variant needs is requested. Pages beyond the country limit are skipped,
    as are forecasts for failed runs and unrouted cities.
    """
    forecast_ingestor.service.require_key()
    index_pages = page_ingestor.index_pages(runs, recorded and recorded.index_pages)
    countries = select_countries(parse_index(index_pages), job.variant.countries)
    city_pages = page_ingestor.city_pages(countries, recorded and recorded.city_pages)
    city_pages = prefilter_by_keys(city_pages, index_pages, ["run_id"])
    cities = job.cities_to_request(index_pages, city_pages)
    responses = forecast_ingestor.forecasts(
        cities, job.variant.shape.horizon, recorded and recorded.responses
    )
    return job.run(LandedResponses(index_pages, city_pages, responses), fail_fast)


def create_replay_service(
    spark: SparkSession, requests_per_second: float | None = None
) -> Service:
    """Create a service that replays recorded responses on all cores, with a dummy API key that is never validated."""
    num_workers = spark.sparkContext.defaultParallelism
    return Service(
        replay_transport,
        requests_per_second or num_workers * REPLAYS_PER_SECOND,
        num_workers,
        uuid.uuid4().hex,
    )


def live_daily_crawl(
    spark: SparkSession, lake: str, out: str | None = None
) -> DataFrame:
    """Crawl and load the wide table for the lake's runs, replaying recorded responses for both services.

    This is a dry run of the ``crawl`` command: only the transport differs. Responses are stored parsed and
    bucketed by request key.
    """
    out = out or new_temp_path(spark, "crawl")
    lookups = Lookups.from_lake(spark, lake, ALL_COLUMNS)
    recorded = LandedResponses.from_lake(spark, lake)
    storage_options = StorageOptions(
        parsed=True, buckets=shuffle_partitions(recorded.responses)
    )
    ingestor = ResponseIngestor(
        create_replay_service(spark), f"{out}/landed", storage_options
    )
    job = DailyLoad(spark, ALL_COLUMNS, out, lookups)
    crawl_and_load(job, recorded.index_pages, ingestor, ingestor, recorded)
    return job.target.read()


def fetch_and_land(
    spark: SparkSession,
    lake: str,
    out: str | None = None,
    requests_per_second: float | None = None,
) -> DataFrame:
    """Fetch each listed city's forecast once per run from recorded responses, and summarize the results.

    Returns one row per run and city name, with its ``listings`` count and an ``outcome`` of ``answered``, ``http``
    (an error status) or ``transport``. Idempotent: rerunning with the same ``out`` sends no requests.
    """
    ingestor = ResponseIngestor(
        create_replay_service(spark, requests_per_second),
        out or new_temp_path(spark, "landed"),
    )
    landed = ingestor.forecasts(
        read_table(spark, lake, "city_listings"),
        WIDE.horizon,
        read_table(spark, lake, "forecast_responses"),
    )
    return landed.selectExpr(
        "run_id",
        "city",
        "listings",
        "status",
        "CASE WHEN status IS NULL THEN 'transport' WHEN status >= 400 THEN 'http' ELSE 'answered' END AS outcome",
        "CAST(octet_length(body) AS BIGINT) AS body_bytes",
    )


def request_plan(spark: SparkSession, lake: str) -> DataFrame:
    """List the distinct index, city page and forecast requests required for each run's city list.

    This shows a run's cost before any request is sent. ``listings`` counts the city list rows per URL.
    The URLs exclude the host and API key.
    """
    urls = {
        "countries": index_url(),
        "cities": city_page_url(slugify("country")),
        "forecast": forecast_url("city", WIDE.horizon),
    }
    requests = F.array(
        *(
            F.struct(url.alias("url"), F.lit(kind).alias("kind"))
            for kind, url in urls.items()
        )
    )
    return (
        read_table(spark, lake, "city_listings")
        .select("run_id", F.inline(requests))
        .filter(F.col("url").isNotNull())
        .groupBy("run_id", "url", "kind")
        .agg(F.count("*").alias("listings"))
    )
