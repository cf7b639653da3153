"""Shared utilities for supervised models: time-based train/test split, training, prediction and evaluation."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecast_lake.models.store import is_trained, load_model, save_model
from forecast_lake.operators.rows import collect_distinct_dates

HELD_OUT_DAYS = 3
_REWEIGHTED_FITS = 4


def scale_feature(column: str, low: float, high: float) -> str:
    """Return a SQL expression that clips ``column`` to the bounds and scales it to [-1, 1]. Nulls map to 0."""
    midpoint = (low + high) / 2
    half_range = (high - low) / 2
    return f"((least(greatest(coalesce({column}, {midpoint}D), {low}), {high}) - {midpoint}D) / {half_range}D)"


DAYLIGHT = "IF(sys_pod = 'd', 1, 0)"
CLOUD_COVER = scale_feature("clouds_all", 0, 100)
HUMIDITY = scale_feature("humidity", 0, 100)
PRESSURE = scale_feature("pressure", 963, 1063)


def hold_out_last_days(
    examples: DataFrame, date_col: str, calendar: DataFrame | None = None
) -> DataFrame:
    """Flag examples as ``held_out`` if they fall on the last three dates in ``calendar`` (default: ``examples``)."""
    holdout_dates = collect_distinct_dates(
        examples if calendar is None else calendar, date_col
    )[-HELD_OUT_DAYS:]
    return examples.withColumn("held_out", F.col(date_col).isin(holdout_dates))


@dataclass(frozen=True)
class Predictor:
    """A Spark ML model whose features are SQL expressions over a forecast row.

    Attributes:
        features: feature expressions, which must never evaluate to null.
        label: expression for the training label.
        estimator: factory for the unfitted estimator.
        model_type: class used to load the fitted model.
        output: output expression over the input columns and the model's ``prediction``.
        untrained: fallback expression used when there was no training data.
        huber_delta: optional Huber loss threshold. Larger errors are penalised linearly to limit outlier influence.
    """

    features: Sequence[str]
    label: str
    estimator: Callable[[], Estimator]
    model_type: type
    output: str
    untrained: str
    huber_delta: float | None = None

    def train(self, examples: DataFrame, path: str) -> None:
        """Fit on ``examples`` and save the model under ``path``."""
        train_df = examples.select(
            self._vector(), F.expr(f"double({self.label}) AS label")
        )
        save_model(
            examples.sparkSession,
            None if examples.isEmpty() else self._fit(train_df),
            path,
        )

    def predict(self, df: DataFrame, path: str, output_col: str) -> DataFrame:
        """Score ``df`` with the model saved under ``path``, adding the prediction as ``output_col``."""
        model = load_model(df.sparkSession, self.model_type, path)
        if model is None:
            return df.withColumn(output_col, F.expr(self.untrained))
        scored = model.transform(df.select("*", self._vector()))
        return scored.select(*df.columns, F.expr(self.output).alias(output_col))

    def train_and_predict(
        self, examples: DataFrame, scoring_df: DataFrame, path: str, output_col: str
    ) -> DataFrame:
        """Train on ``examples``, then score ``scoring_df`` with the saved model."""
        self.train(examples, path)
        return self.predict(scoring_df, path, output_col)

    def _fit(self, train_df: DataFrame) -> Model:
        """Fit the estimator. Huber loss uses iteratively reweighted least squares, with one data pass per iteration."""
        if self.huber_delta is None:
            return self.estimator().fit(train_df)
        scored = train_df.withColumn("prediction", F.lit(0.0))
        weight = self.huber_delta / F.greatest(
            F.expr("abs(label - prediction)"), F.lit(self.huber_delta)
        )
        for _ in range(_REWEIGHTED_FITS):
            model = (
                self.estimator()
                .setWeightCol("weight")
                .fit(scored.withColumn("weight", weight).drop("prediction"))
            )
            scored = model.transform(train_df)
        return model

    def _vector(self) -> Column:
        features_sql = ", ".join(f"double({feature})" for feature in self.features)
        return array_to_vector(F.expr(f"array({features_sql})")).alias("features")


def build_error_report(
    test_df: DataFrame,
    label_col: str,
    methods: Mapping[str, Column],
    power: int,
    model_path: str,
) -> DataFrame:
    """Return the ``examples`` count and ``error`` per ``method``: MAE for ``power=1``, MSE for ``power=2``.

    ``trained`` is false if the model at ``model_path`` had no training data and therefore uses its fallback.
    """
    errors = (
        F.avg(F.abs(prediction - F.col(label_col).cast("double")) ** power).alias(name)
        for name, prediction in methods.items()
    )
    report = test_df.agg(F.count(label_col).alias("examples"), *errors).unpivot(
        "examples", None, "method", "error"
    )
    return report.withColumn(
        "trained", F.lit(is_trained(test_df.sparkSession, model_path))
    )
