"""JDBC sink for loading batches into a relational database."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from forecast_lake.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    is_time_of_day,
    max_length,
)
from forecast_lake.sinks.tables import (
    Audit,
    SchemaMismatchError,
    resolve_batch_name,
    conform_to_schema,
    describe_schema,
)
from forecast_lake.workspace import materialize

_SQL_TYPES = {DATE: "DATE", DOUBLE: "DOUBLE PRECISION", INT: "INTEGER", LONG: "BIGINT"}

# JDBC types accepted in an existing table for each Spark type. Time-of-day strings may be stored as TIME.
_INTEGRAL_TYPES = {"INTEGER", "BIGINT", "DECIMAL", "NUMERIC"}
_COMPATIBLE_JDBC_TYPES = {
    TEXT: {"VARCHAR", "NVARCHAR", "LONGVARCHAR", "CLOB", "TIME"},
    DATE: {"DATE"},
    DOUBLE: {"DOUBLE", "FLOAT"},
    INT: _INTEGRAL_TYPES,
    LONG: _INTEGRAL_TYPES,
}


class JdbcTable:
    """A database table that appends each batch atomically, using only standard SQL.

    Spark commits per task, so executors write to a dedicated staging table. A single transaction then
    copies the rows to the target and records the batch in ``<name>_batches``. Staged rows are deduplicated
    by row number, which makes task retries idempotent. Empty strings are stored as null.

    The constructor creates the table if it does not exist and raises on a schema mismatch. Column names
    in an existing table are matched case-insensitively.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        schema: StructType,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.name = name
        self.schema = schema
        self.properties = dict(properties or {})
        self.connections = connections
        self._texts = [field.name for field in schema if field.dataType == TEXT]
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
        self._create_if_absent(name, self._definitions(time_type="TIME"))
        self._stored = self._stored_columns()
        type_matches = (
            jdbc_type in _COMPATIBLE_JDBC_TYPES[field.dataType]
            for field, jdbc_type in zip(schema, self._stored.values())
        )
        if [column.lower() for column in self._stored] != schema.names or not all(
            type_matches
        ):
            raise SchemaMismatchError(
                f"{name}: found columns {self._stored}, expected ({describe_schema(schema)})"
            )
        self._create_if_absent(
            f"{name}_batches", '"batch" VARCHAR(100) NOT NULL PRIMARY KEY'
        )

    def has_batch(self, batch: str) -> bool:
        with self._transaction() as statement:
            query = f"""SELECT 1 FROM {self.name}_batches WHERE "batch" = '{resolve_batch_name(batch)}'"""
            return statement.executeQuery(query).next()

    def append(
        self, df: DataFrame, batch: str | None = None, audit: Audit | None = None
    ) -> None:
        batch = resolve_batch_name(batch)
        if self.has_batch(batch):
            return
        numbered_df = conform_to_schema(df, self.schema).withColumn(
            "row_no", F.monotonically_increasing_id()
        )
        numbered_df = materialize(numbered_df, "database-batch")
        staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        flag_defs = (f'"has_{name}" INTEGER' for name in self._texts)
        column_defs = ", ".join([self._definitions(time_type="VARCHAR(8)"), *flag_defs])
        self._execute(
            f'CREATE TABLE {staging_table} ({column_defs}, "row_no" BIGINT, "upload" CHAR(36))'
        )
        try:
            self._upload(numbered_df, staging_table)
            if audit:
                audit(numbered_df.drop("row_no"))
            self._execute(
                f"INSERT INTO {self.name}_batches VALUES ('{batch}')",
                self._copy_from(staging_table),
            )
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def read(self) -> DataFrame:
        """Read the table, partitioning the JDBC read on the first date column if there is one."""
        select_exprs = (
            (
                f'CAST("{column}" AS CHAR(8)) AS "{name}"'
                if jdbc_type == "TIME"
                else f'"{column}" AS "{name}"'
            )
            for name, (column, jdbc_type) in zip(
                self.schema.names, self._stored.items()
            )
        )
        source = f"(SELECT {', '.join(select_exprs)} FROM {self.name}) loaded"
        partition_options = {}
        if date_col := next(
            (field.name for field in self.schema if field.dataType == DATE), None
        ):
            lower, upper = self._scan(
                f'(SELECT MIN("{date_col}") AS low, MAX("{date_col}") AS high FROM {source}) days'
            ).first()
            if lower != upper:
                partition_options = dict(
                    partitionColumn=date_col,
                    lowerBound=lower,
                    upperBound=upper,
                    numPartitions=self.connections,
                )
        return self._scan(source, **partition_options).to(self.schema)

    def _scan(self, source: str, **options) -> DataFrame:
        return self.spark.read.options(**options).jdbc(
            self.url, source, properties=self.properties
        )

    def _upload(self, df: DataFrame, staging_table: str) -> None:
        # Stage null strings as '', because some databases reject Spark's typed null in a VARCHAR. Mark non-empty
        # strings with a flag column, because some databases corrupt a large value read twice in one statement.
        flags = {f"has_{name}": (F.col(name) != "").cast("int") for name in self._texts}
        df = df.fillna("").select(
            "*", *(flag.alias(name) for name, flag in flags.items())
        )
        # Unlike Spark's ``uuid``, this generates new values when a task is retried.
        df = df.withColumn("upload", F.expr("reflect('java.util.UUID', 'randomUUID')"))
        writer = df.write.options(numPartitions=self.connections, batchsize=10_000)
        writer.jdbc(self.url, staging_table, mode="append", properties=self.properties)

    def _copy_from(self, staging_table: str) -> str:
        select_exprs = []
        for field, jdbc_type in zip(self.schema, self._stored.values()):
            expr = f'"{field.name}"'
            if field.dataType == TEXT:
                expr = f'CASE WHEN "has_{field.name}" = 1 THEN {expr} END'
            select_exprs.append(
                f"CAST(CAST({expr} AS VARCHAR(32)) AS TIME)"
                if jdbc_type == "TIME"
                else expr
            )
        dedup_query = (
            f'SELECT MIN("upload") AS "first" FROM {staging_table} GROUP BY "row_no"'
        )
        deduped_source = (
            f'{staging_table} JOIN ({dedup_query}) firsts ON "upload" = "first"'
        )
        return f"INSERT INTO {self.name} SELECT {', '.join(select_exprs)} FROM {deduped_source}"

    def _definitions(self, time_type: str) -> str:
        """Return the column definitions as DDL. Unbounded strings use Spark's default type for the dialect."""
        sql = self.spark._jvm.org.apache.spark.sql
        string_type = sql.execution.datasources.jdbc.JdbcUtils.getJdbcType(
            sql.types.DataTypes.StringType, self._dialect
        )
        sql_types = _SQL_TYPES | {TEXT: string_type.databaseTypeDefinition()}

        def get_sql_type(field: StructField) -> str:
            if is_time_of_day(field):
                return time_type
            return (
                f"VARCHAR({max_length(field)})"
                if max_length(field)
                else sql_types[field.dataType]
            )

        return ", ".join(
            f'"{field.name}" {get_sql_type(field)}' for field in self.schema
        )

    def _stored_columns(self) -> dict[str, str]:
        """Map each column name, as stored in the database, to its JDBC type."""
        get_jdbc_type = self.spark._jvm.java.sql.JDBCType.valueOf
        with self._transaction() as statement:
            metadata = statement.executeQuery(
                f"SELECT * FROM {self.name} WHERE 1 = 0"
            ).getMetaData()
            indexes = range(1, metadata.getColumnCount() + 1)
            return {
                metadata.getColumnName(i): get_jdbc_type(
                    metadata.getColumnType(i)
                ).getName()
                for i in indexes
            }

    def _create_if_absent(self, name: str, column_defs: str) -> None:
        try:
            self._execute(f"SELECT 1 FROM {name} WHERE 1 = 0")
        except Py4JJavaError:
            self._execute(f"CREATE TABLE {name} ({column_defs})")

    def _execute(self, *commands: str) -> None:
        with self._transaction() as statement:
            for command in commands:
                statement.execute(command)

    @contextmanager
    def _transaction(self) -> Iterator:
        connection = self._connect()
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _connect(self):
        """Connect through Spark's connection factory, which also finds drivers supplied with ``--jars``."""
        jvm = self.spark._jvm
        settings = jvm.PythonUtils.toScalaMap(
            {**self.properties, "url": self.url, "dbtable": self.name}
        )
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            settings
        )
        return self._dialect.createConnectionFactory(options).apply(-1)
