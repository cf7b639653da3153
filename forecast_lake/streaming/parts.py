"""Partition streaming tables by day and city hash bucket, so a late row rewrites only one bucket of its day."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecast_lake.schemas import TEXT, columns, concat


@dataclass(frozen=True)
class DayPartitioner:
    """Hash-partitions each day by city. Choose ``buckets`` so that each partition holds a few files' worth of rows."""

    buckets: int = 4

    @property
    def column(self) -> str:
        """The partition column name. It includes the bucket count, so opening a table with a different count fails."""
        return f"part_of_{self.buckets}"

    def layout(self, schema: StructType) -> tuple[StructType, str]:
        """Return the schema with the partition column appended, and that column's name, for opening a table."""
        return concat(schema, columns(**{self.column: TEXT})), self.column

    def label(self, df: DataFrame, date_column: Column | str) -> DataFrame:
        """Add the partition column, derived from ``date_column`` and ``city``."""
        return df.withColumn(self.column, self._part(date_column))

    def touched(self, df: DataFrame, *date_columns: Column | str) -> list[str]:
        """Collect the partitions affected by ``df`` across ``date_columns``. The list size is bounded by days * buckets."""
        return sorted(
            row[0]
            for row in df.select(F.explode(F.array(*map(self._part, date_columns))))
            .distinct()
            .collect()
        )

    def _part(self, date_column: Column | str) -> Column:
        return F.concat_ws(
            "_", date_column, F.pmod(F.xxhash64("city"), F.lit(self.buckets))
        )
