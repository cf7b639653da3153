"""A table sink registered in the session's SQL catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from forecast_lake.schemas import max_length
from forecast_lake.sinks.commits import UncommittedFiles
from forecast_lake.sinks.tables import (
    AppendTable,
    Audit,
    resolve_batch_name,
    describe_schema,
    require_columns,
)


class CatalogTable:
    """A Parquet table with an optionally qualified name and one partition per loaded batch.

    The constructor creates the table if it does not exist and raises on a schema mismatch; an existing schema is
    never altered. A batch becomes visible when its partition is added to the catalog, which makes the
    commit atomic on object stores too.
    """

    def __init__(
        self, spark: SparkSession, name: str, schema: StructType, location: str
    ):
        self.spark = spark
        self.name = ".".join(_quote_identifier(part) for part in name.split("."))
        self.schema = schema
        table_exists = spark.catalog.tableExists(self.name)
        if table_exists:
            actual_schema = describe_schema(spark.table(self.name).schema)
            require_columns(
                actual_schema, f"{describe_schema(schema)}, batch string", name
            )
        self._files = AppendTable(spark, location, schema)
        self.folder = self._files.folder
        if not table_exists:
            self._create()

    def has_batch(self, batch: str) -> bool:
        return not self.spark.sql(
            f"SHOW PARTITIONS {self.name} {_partition_clause(batch)}"
        ).isEmpty()

    def append(
        self, df: DataFrame, batch: str | None = None, audit: Audit | None = None
    ) -> None:
        batch = resolve_batch_name(batch)
        self._files.append(self._enforce_lengths(df), batch, audit)
        self._register(batch)

    def adopt(
        self,
        staged: UncommittedFiles,
        batch: str | None = None,
        audit: Audit | None = None,
    ) -> None:
        def validate_batch(staged_df: DataFrame) -> None:
            for field in filter(max_length, self.schema):
                if not staged_df.filter(
                    F.length(field.name) > max_length(field)
                ).isEmpty():
                    raise ValueError(
                        f"{field.name} takes at most {max_length(field)} characters"
                    )
            if audit:
                audit(staged_df)

        batch = resolve_batch_name(batch)
        self._files.adopt(staged, batch, validate_batch)
        self._register(batch)

    def read(self) -> DataFrame:
        return self.spark.table(self.name).drop("batch")

    def _create(self) -> None:
        columns_ddl = ", ".join(
            f"`{field.name}` {_sql_type(field)}" for field in self.schema
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}, batch STRING) USING parquet "
            f"PARTITIONED BY (batch) LOCATION {quote_literal(self._files.folder.path)}"
        )
        for batch in self._files.batches():
            self._register(batch)

    def _register(self, batch: str) -> None:
        location = quote_literal(self._files.location(batch))
        self.spark.sql(
            f"ALTER TABLE {self.name} ADD IF NOT EXISTS {_partition_clause(batch)} LOCATION {location}"
        )

    def _enforce_lengths(self, df: DataFrame) -> DataFrame:
        for field in self.schema:
            if limit := max_length(field):
                length_error = F.raise_error(
                    f"{field.name} takes at most {limit} characters"
                )
                validated_column = F.when(
                    F.length(field.name) > limit, length_error
                ).otherwise(F.col(field.name))
                df = df.withColumn(field.name, validated_column)
        return df


def _sql_type(field: StructField) -> str:
    limit = max_length(field)
    return f"VARCHAR({limit})" if limit else field.dataType.simpleString()


def _partition_clause(batch: str) -> str:
    return f"PARTITION (batch = {quote_literal(batch)})"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
