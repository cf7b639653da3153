"""Spark session setup with tuning defaults. Job results do not depend on these settings."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

PREFERRED_SETTINGS = {
    # Forecast rows compress well and are expensive to process per byte, so even small shuffles need parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The JIT never compiles generated methods whose bytecode exceeds this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid re-sorting buckets that consist of a single sorted file.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}

# Maps each overridden (session, config key) to its (reference count, original value).
_active_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}
_overrides_lock = threading.Lock()


def get_session(app_name: str = "forecast-lake") -> SparkSession:
    """Get or create the Spark session. Config from ``spark-submit`` or the cluster takes precedence."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    for key, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def settings(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a config key, restoring it when its last override across all threads exits."""
    with _overrides_lock:
        ref_count, original_value = _active_overrides.get((spark, key)) or (
            0,
            spark.conf.get(key, None),
        )
        _active_overrides[spark, key] = ref_count + 1, original_value
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _overrides_lock:
            ref_count, original_value = _active_overrides.pop((spark, key))
            if ref_count > 1:
                _active_overrides[spark, key] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_value)
