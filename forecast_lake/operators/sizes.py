"""Read size estimates from Spark's plan statistics without running a job. PySpark has no public API for them."""

from __future__ import annotations

from pyspark.sql import DataFrame


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``, which assumes that filters and aggregations remove no rows."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def source_bytes(df: DataFrame) -> int:
    """Return the total size of the source files of ``df``."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )


def bucket_count(df: DataFrame) -> int | None:
    """Return the bucket count of the first source table of ``df``, or None if it is not bucketed."""
    source = df._jdf.queryExecution().analyzed().collectLeaves().head()
    if source.nodeName() != "LogicalRelation" or source.catalogTable().isEmpty():
        return None
    bucket_spec = source.catalogTable().get().bucketSpec()
    return None if bucket_spec.isEmpty() else bucket_spec.get().numBuckets()


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
