"""Cluster cities by their forecast weather."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecast_lake.functions.weather import (
    HUMIDITY_RANGE,
    TEMPERATURE_RANGE,
    WINDSPEED_RANGE,
)
from forecast_lake.models.store import load_model, save_model
from forecast_lake.operators.history import get_latest_forecasts
from forecast_lake.sources.lake import read_table
from forecast_lake.workspace import materialize, new_temp_path

_MEASURE_RANGES = {
    "temperature": TEMPERATURE_RANGE,
    "humidity": HUMIDITY_RANGE,
    "windspeed": WINDSPEED_RANGE,
}


def compute_city_climates(history: DataFrame) -> DataFrame:
    """Average temperature, humidity and wind speed over each city's latest forecasts, excluding out-of-range rows."""
    forecasts = get_latest_forecasts(history, *_MEASURE_RANGES)
    for name, bounds in _MEASURE_RANGES.items():
        forecasts = forecasts.filter(F.col(name).between(*bounds))
    return forecasts.groupBy("city").agg(
        *(F.avg(name).alias(f"mean_{name}") for name in _MEASURE_RANGES)
    )


def assign_clusters(climates: DataFrame, path: str) -> DataFrame:
    """Add each city's ``cluster`` using the scaler and centroids saved under ``path``."""
    return _predict_clusters(
        load_model(climates.sparkSession, PipelineModel, path), climates
    )


def _predict_clusters(model: PipelineModel | None, climates: DataFrame) -> DataFrame:
    if model is None:
        return climates.withColumn("cluster", F.lit(0))
    return model.transform(climates).select(*climates.columns, "cluster")


def climate_clusters(
    spark: SparkSession, lake: str, out: str | None = None, clusters: int = 6
) -> DataFrame:
    """Cluster cities with k-means on standardised climate features, and save the model.

    Returns one row per city with its means and ``cluster``. Use :func:`assign_clusters` to score new cities later.
    """
    out = out or new_temp_path(spark, "climate-clusters")
    climates = materialize(
        compute_city_climates(read_table(spark, lake, "forecast_history")), "climates"
    )
    stages = [
        VectorAssembler(
            inputCols=[f"mean_{name}" for name in _MEASURE_RANGES], outputCol="means"
        ),
        StandardScaler(inputCol="means", outputCol="features", withMean=True),
        KMeans(k=clusters, predictionCol="cluster", maxIter=100, tol=0.01, seed=1),
    ]
    # k-means needs at least two distinct points. With fewer, the saved model assigns every city to one cluster.
    model = (
        Pipeline(stages=stages).fit(climates)
        if len(climates.drop("city").distinct().take(2)) == 2
        else None
    )
    save_model(spark, model, f"{out}/model")
    return _predict_clusters(model, climates)
