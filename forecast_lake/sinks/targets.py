"""Resolve a job's target table from the Spark session configuration."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from forecast_lake.sinks.catalog import CatalogTable
from forecast_lake.sinks.jdbc import JdbcTable
from forecast_lake.sinks.tables import AppendTable, Target

TABLE_SETTING = "spark.forecast_lake.table"
JDBC_SETTINGS = "spark.forecast_lake.jdbc"


def open_target(spark: SparkSession, out: str, schema: StructType) -> Target:
    """Open the configured SQL table, falling back to a file-based table under ``out``."""
    if spark.conf.get(TABLE_SETTING, None) or spark.conf.get(
        f"{JDBC_SETTINGS}.url", None
    ):
        return open_sql_table(spark, out, schema)
    return AppendTable(spark, f"{out}/forecasts", schema)


def open_sql_table(spark: SparkSession, out: str, schema: StructType) -> Target:
    """A database table if ``spark.forecast_lake.jdbc.url`` is set, else a catalog table under ``out``.

    ``spark.forecast_lake.table`` names it. Without that setting, each output folder has a table of
    its own, in the current database.
    """
    table_name = spark.conf.get(TABLE_SETTING, None)
    default_name = f"forecast_{hashlib.sha256(out.encode()).hexdigest()[:16]}"
    if url := spark.conf.get(f"{JDBC_SETTINGS}.url", None):
        credentials = {
            key: spark.conf.get(f"{JDBC_SETTINGS}.{key}", None)
            for key in ("user", "password")
        }
        return JdbcTable(
            spark,
            url,
            table_name or default_name,
            schema,
            {k: v for k, v in credentials.items() if v},
        )
    table_name = (
        table_name
        or f"{spark.catalog.currentCatalog()}.{spark.catalog.currentDatabase()}.{default_name}"
    )
    return CatalogTable(spark, table_name, schema, f"{out}/forecasts")
