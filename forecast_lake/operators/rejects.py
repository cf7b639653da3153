"""A common schema for everything a job rejects, so that no data is dropped silently."""

from __future__ import annotations

from pyspark.sql import DataFrame


def to_rejects(
    df: DataFrame, scope: str, subject: str, source_id: str, reason: str
) -> DataFrame:
    """Project ``df`` to the ``REJECTS`` schema.

    ``scope`` is the type of item rejected: a run, page, response or file. The remaining arguments are SQL
    expressions for its name, its ID in the landing table, and the reject reason.
    """
    return df.selectExpr(
        "run_id",
        f"'{scope}' AS scope",
        f"CAST({subject} AS STRING) AS subject",
        f"CAST({source_id} AS BIGINT) AS source_id",
        f"{reason} AS reason",
    )
