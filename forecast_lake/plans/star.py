"""Publish the forecast history for reporting tools as a star schema with one fact table and two dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from forecast_lake.operators.joins import lookup_join, prefilter_by_keys
from forecast_lake.operators.numbering import get_next_id, add_sequential_ids
from forecast_lake.operators.rows import collect_distinct_dates
from forecast_lake.schemas import FORECAST_HISTORY, LONG
from forecast_lake.sinks.tables import AppendTable, DailyLog
from forecast_lake.sources.lake import read_table
from forecast_lake.workspace import new_temp_path, scratch_tables

PLACE = ("city", "country", "latitude", "longitude")
CONDITION = ("weathercode", "weather_main", "weather_description", "weather_icon")


class Dimension:
    """A dimension table with one row and a stable surrogate ``key`` per distinct combination of ``attributes``.

    Comparison is exact and null-safe. Keys are sequential rather than hashed, so they can never
    collide.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, attributes: Sequence[str]
    ):
        self.key, self.values = key, attributes
        fields = (FORECAST_HISTORY[name] for name in attributes)
        self.table = AppendTable(
            spark, path, StructType([StructField(key, LONG), *fields])
        )

    def extend(self, df: DataFrame) -> None:
        """Insert the attribute combinations in ``df`` that have no surrogate key yet, in one commit."""
        existing = self.table.read()
        incoming = self._packed(df.select(*self.values).distinct())
        new_rows = add_sequential_ids(
            incoming.join(self._packed(existing), "values", "left_anti"),
            self.key,
            get_next_id(existing, self.key),
        )
        if not new_rows.isEmpty():
            self.table.append(new_rows.select(self.key, "values.*"))

    def to_keys(self, df: DataFrame) -> DataFrame:
        """Replace the attribute columns with the surrogate key."""
        return lookup_join(
            self._packed(df), self._packed(self.table.read()), ["values"], "row_id"
        ).drop("values")

    def to_values(self, facts: DataFrame) -> DataFrame:
        """Join the attribute columns to ``facts`` on the surrogate key."""
        return lookup_join(facts, self.table.read(), [self.key], "row_id")

    def _packed(self, df: DataFrame) -> DataFrame:
        """Pack the attribute columns into a struct to use as a null-safe join key."""
        return df.withColumn("values", F.struct(*self.values)).drop(*self.values)


class StarSchema:
    """The append-only ``facts``, ``places`` and ``conditions`` tables under ``out``.

    The dimensions commit first, so an interrupted load never leaves orphaned facts. Loads must
    not run concurrently.
    """

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.places = Dimension(spark, f"{out}/places", "place_key", PLACE)
        self.conditions = Dimension(
            spark, f"{out}/conditions", "condition_key", CONDITION
        )
        row_id, *rest = FORECAST_HISTORY
        self._fields = [
            row_id,
            StructField(self.places.key, LONG),
            StructField(self.conditions.key, LONG),
            *rest,
        ]
        fact_schema = StructType(
            [field for field in self._fields if field.name not in PLACE + CONDITION]
        )
        self.facts = DailyLog(spark, f"{out}/facts", fact_schema, "run_date")

    def load(self, history: DataFrame) -> None:
        """Append the ``history`` rows not yet stored, deduplicated by ``row_id``, including late-arriving ones.

        Duplicates share a ``run_date``, so only the ids for those days are read, and only new rows are shuffled.
        """
        existing = self.facts.read(collect_distinct_dates(history, "run_date"))
        with scratch_tables(self.spark) as save_temp:
            new_ids = save_temp(
                history.select("row_id", "run_date")
                .distinct()
                .join(existing, "row_id", "left_anti"),
                "fresh",
            )
            if not (days := collect_distinct_dates(new_ids, "run_date")):
                return
            candidates = prefilter_by_keys(
                history.filter(F.col("run_date").isin(days)), new_ids, ["row_id"]
            )
            new_rows = save_temp(
                candidates.dropDuplicates(["row_id"]).join(
                    new_ids, "row_id", "left_semi"
                ),
                "rows",
            )
            self.places.extend(new_rows)
            self.conditions.extend(new_rows)
            self.facts.append(
                days,
                self.places.to_keys(self.conditions.to_keys(new_rows)),
                self.facts.next_version(),
            )

    def joined(self) -> DataFrame:
        """Return all facts joined to the place and condition dimensions."""
        rows = self.places.to_values(self.conditions.to_values(self.facts.read()))
        return rows.select(*(field.name for field in self._fields))


def publish_star_schema(
    spark: SparkSession, lake: str, out: str | None = None
) -> DataFrame:
    """Publish the history as a fact table with place and condition dimensions, using stable surrogate keys.

    A new star schema is seeded with the earliest ``run_date`` before the full history is loaded. Later calls with
    the same ``out`` append only new rows. Returns the facts joined to both dimensions.
    """
    star = StarSchema(spark, out or new_temp_path(spark, "star"))
    history = read_table(spark, lake, "forecast_history")
    if not star.facts.has_version(0):
        star.load(
            history.filter(
                F.col("run_date") == history.agg(F.min("run_date")).first()[0]
            )
        )
    star.load(history)
    return star.joined()
