"""Test that the models outperform their baselines on held-out days without data leakage."""

import datetime as dt
from statistics import fmean

import numpy as np
import pytest

from forecast_lake.models.climates import assign_clusters, climate_clusters
from forecast_lake.models.corrections import rain_calibration, temperature_correction
from forecast_lake.models.gusts import gust_imputation
from tests.support.compare import assert_rows_equal, collect_rows, read_snapshot
from tests.support.lakes import Lake

GUST_ROWS_SQL = """
    SELECT DISTINCT row_id, windspeed, windgust,
           run_date IN (SELECT DISTINCT run_date FROM forecast_history ORDER BY run_date DESC LIMIT 3) AS held_out
    FROM forecast_history WHERE windspeed BETWEEN 0 AND 120"""

EXAMPLES_SQL_TEMPLATE = """
    WITH issues AS (
        SELECT *, date - run_date AS lead_days FROM forecast_history WHERE city IS NOT NULL AND {usable}
        QUALIFY row_number() OVER (PARTITION BY city, date, hour, run_date ORDER BY row_id DESC) = 1)
    SELECT early.*, same_day.temperature AS final_temperature, same_day.weathercode BETWEEN 200 AND 699 AS wet,
           dense_rank() OVER (ORDER BY early.date DESC) <= 3 AS held_out
    FROM issues early JOIN issues same_day USING (city, date, hour)
    WHERE early.lead_days >= 1 AND same_day.lead_days = 0"""
TEMPERATURE_EXAMPLES_SQL = EXAMPLES_SQL_TEMPLATE.format(
    usable="temperature BETWEEN -90 AND 60"
)
RAIN_EXAMPLES_SQL = EXAMPLES_SQL_TEMPLATE.format(
    usable="weathercode IS NOT NULL AND pop BETWEEN 0 AND 1"
)

CITY_CLIMATES_SQL = """
    SELECT city, avg(temperature) AS mean_temperature, avg(humidity) AS mean_humidity, avg(windspeed) AS mean_windspeed
    FROM (SELECT * FROM forecast_history WHERE city IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY city, date, hour ORDER BY run_date DESC, row_id DESC) = 1)
    WHERE temperature BETWEEN -90 AND 60 AND humidity BETWEEN 0 AND 100 AND windspeed BETWEEN 0 AND 120
    GROUP BY city"""


@pytest.fixture
def has_signal(lake, awkward):
    """Return whether the lake has a learnable signal. The ``awkward`` lake has none because its values are random."""
    return lake is not awkward


def read_errors_by_method(spark, out):
    return {
        row["method"]: row["error"]
        for row in collect_rows(read_snapshot(spark, f"{out}/errors"))
    }


def test_gust_imputation(spark, lake, has_signal, out):
    rows = {row["row_id"]: row for row in lake.sql(GUST_ROWS_SQL)}
    result = gust_imputation(spark, lake.path, out)
    assert_rows_equal(
        result.drop("predicted_gust"),
        [r for r in rows.values() if r["held_out"] or r["windgust"] is None],
    )
    assert result.filter("predicted_gust >= 0").count() == result.count()

    train_rows = [
        row
        for row in rows.values()
        if not row["held_out"] and row["windgust"] is not None
    ]
    gust_factor = sum(row["windgust"] for row in train_rows) / sum(
        row["windspeed"] for row in train_rows
    )
    test_rows = collect_rows(result.filter("held_out AND windgust IS NOT NULL"))
    errors = {
        "model": fmean(
            abs(row["predicted_gust"] - row["windgust"]) for row in test_rows
        ),
        "constant_factor": fmean(
            abs(gust_factor * rows[row["row_id"]]["windspeed"] - row["windgust"])
            for row in test_rows
        ),
    }
    assert read_errors_by_method(spark, out) == pytest.approx(errors)
    assert errors["model"] <= 0.6 * errors["constant_factor"] or not has_signal


def test_temperature_correction(spark, lake, has_signal, out):
    result = temperature_correction(spark, lake.path, out)
    held_out_rows = [
        row for row in lake.sql(TEMPERATURE_EXAMPLES_SQL) if row["held_out"]
    ]
    assert_rows_equal(result.drop("corrected_temperature"), held_out_rows)
    test_rows = collect_rows(result)
    errors = {
        method: fmean(abs(row[column] - row["final_temperature"]) for row in test_rows)
        for method, column in (
            ("model", "corrected_temperature"),
            ("uncorrected", "temperature"),
        )
    }
    assert read_errors_by_method(spark, out) == pytest.approx(errors)
    assert errors["model"] <= 0.7 * errors["uncorrected"] or not has_signal


def test_rain_calibration(spark, lake, has_signal, out):
    examples = lake.sql(RAIN_EXAMPLES_SQL)
    result = rain_calibration(spark, lake.path, out)
    assert_rows_equal(
        result.drop("probability"), [row for row in examples if row["held_out"]]
    )
    base_rate = fmean(row["wet"] for row in examples if not row["held_out"])
    test_rows = [
        row | {"model": row["probability"], "training_share": base_rate}
        for row in collect_rows(result)
    ]
    assert all(0 <= row["probability"] <= 1 for row in test_rows)
    methods = ("model", "pop", "training_share")
    errors = {
        method: fmean((row[method] - row["wet"]) ** 2 for row in test_rows)
        for method in methods
    }
    assert read_errors_by_method(spark, out) == pytest.approx(errors)
    assert (
        errors["model"] <= 0.7 * min(errors["pop"], errors["training_share"])
        or not has_signal
    )


@pytest.mark.parametrize(
    "job, examples, prediction, change",
    [
        (
            temperature_correction,
            TEMPERATURE_EXAMPLES_SQL,
            "corrected_temperature",
            {"temperature": 55.0},
        ),
        (rain_calibration, RAIN_EXAMPLES_SQL, "probability", {"weathercode": 500}),
    ],
    ids=["temperature", "rain"],
)
def test_held_out_labels_do_not_leak_into_correction_models(
    spark, sample, tmp_path, job, examples, prediction, change
):
    holdout_start = min(row["date"] for row in sample.sql(examples) if row["held_out"])

    def is_held_out_label(row):
        is_valid = (
            row["weathercode"] is not None and -90 <= (row["temperature"] or 99) <= 60
        )
        return is_valid and row["date"] == row["run_date"] >= holdout_start

    history = [
        row | change if is_held_out_label(row) else row
        for row in sample["forecast_history"]
    ]
    modified_lake = Lake.write(tmp_path, forecast_history=history)
    assert_rows_equal(
        job(spark, modified_lake.path).select("row_id", prediction),
        collect_rows(job(spark, sample.path)),
    )


def test_held_out_labels_do_not_leak_into_gust_model(spark, sample, tmp_path):
    held_out_ids = {
        row["row_id"] for row in sample.sql(GUST_ROWS_SQL) if row["held_out"]
    }
    history = [
        row | {"windgust": 99.0} if row["row_id"] in held_out_ids else row
        for row in sample["forecast_history"]
    ]
    result = gust_imputation(spark, Lake.write(tmp_path, forecast_history=history).path)
    assert_rows_equal(
        result.drop("windgust"), collect_rows(gust_imputation(spark, sample.path))
    )


def test_climate_clusters(spark, lake, out):
    result = climate_clusters(spark, lake.path, out)
    assert_rows_equal(result.drop("cluster"), lake.sql(CITY_CLIMATES_SQL))
    assert_rows_equal(
        assign_clusters(result.drop("cluster"), f"{out}/model"), collect_rows(result)
    )

    pdf = result.toPandas()
    features = pdf.filter(like="mean_").to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    cluster_ids, assignments = np.unique(pdf["cluster"], return_inverse=True)
    centroids = np.array(
        [points[assignments == n].mean(axis=0) for n in range(len(cluster_ids))]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert set(cluster_ids) <= set(range(6))
    assert (
        squared_distances[np.arange(len(points)), assignments].sum()
        <= 0.5 * (points**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == assignments).mean() >= 0.95


@pytest.mark.parametrize(
    "days", [2, 5], ids=["nothing to learn from", "one constant example"]
)
def test_models_handle_single_city_with_constant_weather(spark, tmp_path, days):
    weather = {
        "city": "Alder",
        "hour": "12:00:00",
        "temperature": 5.0,
        "humidity": 50,
        "weathercode": 800,
    }
    weather |= {"pop": 0.0, "windspeed": 2.0, "windgust": 2.0}
    history = [
        weather
        | {
            "row_id": 2 * day + lead,
            "run_date": dt.date(2024, 3, day),
            "date": dt.date(2024, 3, day + lead),
        }
        for day in range(1, days + 1)
        for lead in (0, 1)
    ]
    lake_path = Lake.write(tmp_path, forecast_history=history).path
    expected_by_job = {
        gust_imputation: 2,
        temperature_correction: 5,
        rain_calibration: 0,
        climate_clusters: 0,
    }
    for job, expected in expected_by_job.items():
        out = f"{tmp_path}/{job.__name__}"
        result = job(spark, lake_path, out)
        predictions = [row[-1] for row in result.collect()]
        assert predictions and predictions == pytest.approx(
            [expected] * len(predictions), abs=0.01
        )
        if job is climate_clusters:
            assert_rows_equal(
                assign_clusters(result.drop("cluster"), f"{out}/model"),
                collect_rows(result),
            )
        else:
            assert_rows_equal(
                read_snapshot(spark, f"{out}/errors").select("trained").distinct(),
                [(days == 5,)],
            )


def test_gust_model_fits_extreme_gusts_and_is_robust_to_outliers(spark, tmp_path):
    history = [
        {
            "row_id": n,
            "run_date": dt.date(2024, 3, 1 + n % 5),
            "windspeed": 100.0 + n % 7,
            "windgust": 150.0 + n % 7,
        }
        for n in range(200)
    ]
    history[0]["windgust"] = 1e6
    result = gust_imputation(spark, Lake.write(tmp_path, forecast_history=history).path)
    assert all(
        row["predicted_gust"] == pytest.approx(row["windgust"], abs=0.5)
        for row in collect_rows(result)
    )
