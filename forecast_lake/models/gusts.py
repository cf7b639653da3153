"""Impute wind gusts missing from the API responses."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecast_lake.functions.weather import WINDSPEED_RANGE
from forecast_lake.models.supervised import (
    CLOUD_COVER,
    DAYLIGHT,
    HUMIDITY,
    PRESSURE,
    Predictor,
    build_error_report,
    hold_out_last_days,
)
from forecast_lake.sinks.tables import publish
from forecast_lake.sources.lake import read_table
from forecast_lake.workspace import materialize, new_temp_path

# Gust speed is modelled as mean wind speed times a gust factor that increases with turbulence.
GUST_MODEL = Predictor(
    features=[
        f"windspeed * {factor}"
        for factor in ("1", DAYLIGHT, CLOUD_COVER, HUMIDITY, PRESSURE)
    ],
    label="windgust",
    estimator=lambda: LinearRegression(solver="normal", regParam=1e-6),
    model_type=LinearRegressionModel,
    output="greatest(prediction, 0D)",
    untrained="windspeed",
    huber_delta=2.0,
)


def gust_imputation(
    spark: SparkSession, lake: str, out: str | None = None
) -> DataFrame:
    """Predict gusts where they are missing and for the last three run dates, which are held out as a test set.

    Saves the test errors of the model and a constant gust factor baseline.
    """
    out = out or new_temp_path(spark, "gusts")
    history = read_table(spark, lake, "forecast_history")
    feature_cols = ["windspeed", "sys_pod", "clouds_all", "humidity", "pressure"]
    valid_forecasts = history.filter(F.col("windspeed").between(*WINDSPEED_RANGE))
    examples = hold_out_last_days(valid_forecasts, "run_date", history).select(
        "row_id", "held_out", "windgust", *feature_cols
    )
    examples = materialize(examples.distinct(), "examples")

    train_df = examples.filter("NOT held_out AND windgust IS NOT NULL")
    scoring_df = examples.filter("held_out OR windgust IS NULL")
    predictions = GUST_MODEL.train_and_predict(
        train_df, scoring_df, f"{out}/model", "predicted_gust"
    )

    gust_factor = train_df.selectExpr(
        "try_divide(sum(windgust), sum(windspeed))"
    ).scalar()
    methods = {
        "model": F.col("predicted_gust"),
        "constant_factor": F.col("windspeed") * gust_factor,
    }
    publish(
        build_error_report(
            predictions.filter("held_out"), "windgust", methods, 1, f"{out}/model"
        ),
        f"{out}/errors",
    )
    return predictions.select("row_id", "held_out", "windgust", "predicted_gust")
