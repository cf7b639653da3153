"""The wide job's six continent branches, which can fail and be retried independently."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecast_lake import schemas
from forecast_lake.formats import STRICT_CSV
from forecast_lake.operators.answers import explode_by_listing, get_rejected_responses
from forecast_lake.operators.continents import ROUTES
from forecast_lake.operators.payload_shapes import WIDE
from forecast_lake.operators.payloads import format_date_column, explode_wide
from forecast_lake.plans.extract import join_listing_responses
from forecast_lake.sinks.slices import PartitionedSnapshotTable
from forecast_lake.sinks.tables import AppendTable, Audit, open_csv_table
from forecast_lake.sources.lake import read_table
from forecast_lake.workspace import scratch_tables

log = logging.getLogger(__name__)

ROUTED_FORECAST = schemas.concat(
    schemas.columns(run_id=schemas.LONG, route_continent=schemas.TEXT),
    schemas.WIDE_FORECAST,
)
_MAX_REASON_CHARS = 1000


class IncompleteBranchesError(RuntimeError):
    """Raised when some branches have no output for the current city list."""


class BranchOutputs:
    """The branches' CSV output, partitioned by continent under ``<out>/forecasts``.

    Each branch's commit records its input city list and serves as its completion marker.
    ``<out>/rejects`` logs the rejected responses and failed branches of every attempt.
    """

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.forecasts = PartitionedSnapshotTable(
            spark, f"{out}/forecasts", ROUTED_FORECAST, "route_continent", STRICT_CSV
        )
        self.rejects = AppendTable(spark, f"{out}/rejects", schemas.REJECTS)

    def run(
        self,
        lake: str,
        source: str,
        continents: Sequence[str] = ROUTES,
        audit: Audit | None = None,
    ) -> None:
        """Overwrite the output of the given branches in a single pass over the responses landed so far.

        Only their partitions of the city list under ``source`` are read, and other branches' files are untouched.
        On failure, the error is recorded and re-raised, and the branch's previous output is preserved.
        """
        if unknown := set(continents) - set(ROUTES):
            raise ValueError(
                f"there is no branch for {sorted(unknown)}; choose from {ROUTES}"
            )
        try:
            self._extract(lake, source, continents, audit)
        except Exception as exc:
            reason = F.lit(f"{type(exc).__name__}: {exc}"[:_MAX_REASON_CHARS])
            null_id = F.lit(None).cast("bigint")
            subject = F.explode(F.lit(list(continents)))
            failures = self.spark.range(0, 1, 1, 1).select(
                null_id, F.lit("branch"), subject, null_id, reason
            )
            self.rejects.append(failures.toDF(*schemas.REJECTS.names))
            raise

    def run_apart(
        self, lake: str, source: str, audits: Mapping[str, Audit] | None = None
    ) -> list[str]:
        """Run all branches concurrently as independent jobs, and return the continents that failed."""

        @inheritable_thread_target(self.spark)
        def run_branch(continent: str) -> bool:
            try:
                self.run(lake, source, [continent], (audits or {}).get(continent))
            except Exception as exc:
                log.warning("the branch for %s failed: %s", continent, exc)
                return True
            return False

        with ThreadPoolExecutor(len(ROUTES)) as pool:
            return [
                continent
                for continent, failed in zip(ROUTES, pool.map(run_branch, ROUTES))
                if failed
            ]

    def merged(self) -> tuple[DataFrame, str]:
        """Return all branches' rows and the city list's commit id. Every branch must have completed that list."""
        commits = {
            continent: self.forecasts.slice(continent).current() for continent in ROUTES
        }
        source = next(
            (commit.notes["source"] for commit in commits.values() if commit), None
        )
        latest_id = source and open_csv_table(self.spark, source).current().id
        if pending := [
            name
            for name, commit in commits.items()
            if not commit or commit.notes["list"] != latest_id
        ]:
            raise IncompleteBranchesError(
                f"these branches have not finished: {', '.join(pending)}"
            )
        return self.forecasts.read(ROUTES), latest_id

    def _extract(
        self, lake: str, source: str, continents: Sequence[str], audit: Audit | None
    ) -> None:
        city_table = open_csv_table(self.spark, f"{source}/cities")
        code_lookup = read_table(self.spark, lake, "continent_by_code")
        commit_metadata = {
            "source": city_table.folder.path,
            "list": city_table.current().id,
        }
        cities = city_table.read().filter(F.col("route_continent").isin(*continents))
        with scratch_tables(self.spark) as materialize:
            responses = materialize(
                join_listing_responses(cities, lake, WIDE, "route_continent"), "answers"
            )
            self.rejects.append(get_rejected_responses(responses).distinct())
            rows = format_date_column(
                explode_wide(explode_by_listing(responses), code_lookup)
            )
            self.forecasts.replace(continents, rows, audit, commit_metadata)
