"""Views over the append-only forecast table, in which multiple runs forecast the same target time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecast_lake.operators.rows import get_latest_per_key

INSTANT_KEY = ["city", "date", "hour"]
ISSUE_KEY = [*INSTANT_KEY, "run_date"]

# Loads can arrive days late, so row_id only orders rows within a run date.
ISSUE_ORDER = ["run_date", "row_id"]


def _select_with_city(history: DataFrame, value_cols: tuple[str, ...]) -> DataFrame:
    return history.filter(F.col("city").isNotNull()).select(
        *INSTANT_KEY, *ISSUE_ORDER, *value_cols
    )


def get_latest_forecasts(history: DataFrame, *value_cols: str) -> DataFrame:
    """Return the most recently issued forecast per city and target time, including ``value_cols``."""
    return get_latest_per_key(
        _select_with_city(history, value_cols), INSTANT_KEY, ISSUE_ORDER
    )


def get_daily_issues(history: DataFrame, *value_cols: str) -> DataFrame:
    """Return the latest forecast per city, target time and run date, including ``value_cols``."""
    return get_latest_per_key(
        _select_with_city(history, value_cols), ISSUE_KEY, ["row_id"]
    )


def join_final_forecasts(forecasts: DataFrame, *value_cols: str) -> DataFrame:
    """Pair forecasts issued ``lead_days`` ahead with the ``final_<column>`` values from the same-day forecast.

    Target times with no same-day forecast are dropped. Each city and target time has at most one forecast per
    run date, which bounds the window size.
    """
    same_day_values = F.when(F.col("lead_days") == 0, F.struct(*value_cols))
    final_values = F.first(same_day_values, ignorenulls=True).over(
        Window.partitionBy(*INSTANT_KEY)
    )
    return (
        forecasts.withColumn("lead_days", F.datediff("date", "run_date"))
        .withColumn("final", final_values)
        .filter("lead_days >= 1 AND final IS NOT NULL")
        .withColumns({f"final_{name}": F.col(f"final.{name}") for name in value_cols})
        .drop("final")
    )
