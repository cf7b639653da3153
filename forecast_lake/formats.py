"""File formats with matching read and write options, so data round-trips unchanged."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and its matching read and write options."""

    name: str
    read_options: dict = field(default_factory=dict)
    write_options: dict = field(default_factory=dict)

    def reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format(self.name).options(**self.read_options)

    def scan(
        self,
        spark: SparkSession,
        paths: list[str],
        schema: StructType,
        base_path: str | None = None,
    ) -> DataFrame:
        """Read the ``schema`` columns from zero or more ``paths``, discovering partitions under ``base_path``."""
        if not paths:
            null_columns = (
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            )
            return spark.range(0).select(*null_columns).filter("false")
        rows = (
            self.reader(spark)
            .options(**({"basePath": base_path} if base_path else {}))
            .schema(schema)
            .load(paths)
        )
        return rows.selectExpr(*(f"`{name}`" for name in schema.names))

    def writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.format(self.name).options(**self.write_options)


PARQUET = FileFormat("parquet")

# RFC 4180 with a header: quotes are doubled, and surrounding spaces and line breaks are preserved. Empty strings
# and nulls are both written as empty fields. Multiline CSV is not splittable, so records per file are capped.
CSV = FileFormat(
    "csv",
    read_options={"header": True, "escape": '"', "multiLine": True},
    write_options={
        "header": True,
        "escape": '"',
        "lineSep": "\n",
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "maxRecordsPerFile": 1_000_000,
    },
)
STRICT_CSV = replace(CSV, read_options=CSV.read_options | {"mode": "FAILFAST"})
