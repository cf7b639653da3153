"""Predict the final (same-day) forecast from forecasts issued days earlier."""

from __future__ import annotations

from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
    LinearRegression,
    LinearRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecast_lake.functions.weather import (
    PROBABILITY_RANGE,
    TEMPERATURE_RANGE,
    has_precipitation,
)
from forecast_lake.models.supervised import (
    CLOUD_COVER,
    DAYLIGHT,
    HUMIDITY,
    PRESSURE,
    Predictor,
    build_error_report,
    hold_out_last_days,
)
from forecast_lake.operators.history import get_daily_issues, join_final_forecasts
from forecast_lake.sinks.tables import publish
from forecast_lake.sources.lake import read_table
from forecast_lake.workspace import materialize, new_temp_path

_CONDITION_COLUMNS = ["sys_pod", "clouds_all", "humidity", "pressure"]

# Temperature bias grows with lead time, at a rate that depends on the weather conditions.
TEMPERATURE_MODEL = Predictor(
    features=[
        f"lead_days * {rate}"
        for rate in ("1", DAYLIGHT, CLOUD_COVER, HUMIDITY, PRESSURE)
    ],
    label="final_temperature - temperature",
    estimator=lambda: LinearRegression(solver="normal", regParam=1e-6),
    model_type=LinearRegressionModel,
    output="temperature + prediction",
    untrained="temperature",
    # A city name that resolves to a different location between runs produces large outliers.
    huber_delta=2.0,
)

# Each rain feature becomes less predictive as lead time increases.
_RAIN_FEATURES = ("pop", "IF(wet, 1, 0)", CLOUD_COVER, HUMIDITY, PRESSURE)
RAIN_MODEL = Predictor(
    features=[
        *_RAIN_FEATURES,
        *(f"{feature} / lead_days" for feature in ("1", *_RAIN_FEATURES)),
    ],
    label="final_wet",
    # Logistic regression via Newton's method (IRLS), which takes far fewer passes over the data than L-BFGS.
    estimator=lambda: GeneralizedLinearRegression(
        family="binomial", regParam=1e-3, maxIter=12, tol=0.05
    ),
    model_type=GeneralizedLinearRegressionModel,
    output="prediction",
    untrained="pop",
)


def _build_training_examples(
    history: DataFrame, target_col: str, *feature_cols: str
) -> DataFrame:
    """Pair early forecasts with the final value of ``target_col``, holding out the last three forecast dates."""
    pairs = join_final_forecasts(
        get_daily_issues(history, target_col, *feature_cols, *_CONDITION_COLUMNS),
        target_col,
    )
    return hold_out_last_days(
        materialize(pairs.drop("city", "hour", "run_date"), "examples"), "date"
    )


def temperature_correction(
    spark: SparkSession, lake: str, out: str | None = None
) -> DataFrame:
    """Bias-correct held-out temperature forecasts, and save the errors of the model and the uncorrected baseline.

    The last three forecast dates are held out and the model is trained on the rest. Returns one row per held-out
    early forecast, with its target ``final_temperature``.
    """
    out = out or new_temp_path(spark, "temperature-correction")
    history = read_table(spark, lake, "forecast_history")
    examples = _build_training_examples(
        history.filter(F.col("temperature").between(*TEMPERATURE_RANGE)), "temperature"
    )
    corrected = TEMPERATURE_MODEL.train_and_predict(
        examples.filter("NOT held_out"),
        examples.filter("held_out"),
        f"{out}/model",
        "corrected_temperature",
    )
    methods = {
        "model": F.col("corrected_temperature"),
        "uncorrected": F.col("temperature"),
    }
    publish(
        build_error_report(corrected, "final_temperature", methods, 1, f"{out}/model"),
        f"{out}/errors",
    )
    return corrected.select(
        "row_id",
        "lead_days",
        "temperature",
        "final_temperature",
        "corrected_temperature",
    )


def rain_calibration(
    spark: SparkSession, lake: str, out: str | None = None
) -> DataFrame:
    """For each held-out early forecast, predict the probability that the same-day forecast has precipitation.

    Saves the Brier scores of the model and two baselines: the API's own probability and the training base rate.
    """
    out = out or new_temp_path(spark, "rain-calibration")
    history = read_table(spark, lake, "forecast_history")
    valid_forecasts = history.filter(
        F.col("weathercode").isNotNull() & F.col("pop").between(*PROBABILITY_RANGE)
    )
    examples = _build_training_examples(
        valid_forecasts.withColumn("wet", has_precipitation()), "wet", "pop"
    )
    train_df = examples.filter("NOT held_out")
    calibrated = RAIN_MODEL.train_and_predict(
        train_df, examples.filter("held_out"), f"{out}/model", "probability"
    )
    methods = {
        "model": F.col("probability"),
        "pop": F.col("pop"),
        "training_share": train_df.selectExpr("avg(double(final_wet))").scalar(),
    }
    publish(
        build_error_report(calibrated, "final_wet", methods, 2, f"{out}/model"),
        f"{out}/errors",
    )
    return calibrated.selectExpr(
        "row_id", "lead_days", "pop", "final_wet AS wet", "probability"
    )
