"""Boundary tests for reports, using small inputs and hand-computed expected results."""

import datetime as dt

from forecast_lake.plans.dimensions import city_population_versions
from forecast_lake.reports import series, summaries
from tests.support.compare import assert_rows_equal
from tests.support.lakes import Lake


def day(day_num):
    return dt.date(2024, 3, day_num)


def make_timestamp(day_num, hour):
    return dt.datetime.fromisoformat(f"{day(day_num)} {hour}")


def make_forecast_row(day_num, hour, **overrides):
    return {
        "city": "Alder",
        "date": day(day_num),
        "hour": hour,
        "run_date": day(1),
    } | overrides


def write_test_lake(lake_dir, history, **tables):
    rows = [{"row_id": row_id} | row for row_id, row in enumerate(history)]
    return Lake.write(lake_dir, forecast_history=rows, **tables).path


def test_resample_interpolates_only_gaps_up_to_six_hours(spark, tmp_path):
    points = [
        (9, "21:30:00", 0.0),
        (10, "01:00:00", None),
        (10, "03:30:00", 12.0),
        (10, "09:30:01", 50.0),
    ]
    points += [(10, "20:00:00", 7.0)]
    result = series.hourly_resample(
        spark,
        write_test_lake(
            tmp_path, [make_forecast_row(n, h, temperature=t) for n, h, t in points]
        ),
    )
    interpolated = [
        ("Alder", make_timestamp(9, "22:00") + dt.timedelta(hours=n), 1.0 + 2 * n, True)
        for n in range(6)
    ]
    assert_rows_equal(
        result, [*interpolated, ("Alder", make_timestamp(10, "20:00"), 7.0, False)]
    )


def test_only_intervals_over_three_hours_are_reported_as_gaps(spark, tmp_path):
    times = [
        (9, "21:00:00"),
        (10, "00:00:00"),
        (10, "00:00:00"),
        (10, "03:00:36"),
        (12, "03:00:36"),
    ]
    result = series.forecast_gaps(
        spark, write_test_lake(tmp_path, [make_forecast_row(*time) for time in times])
    )
    gaps = [
        (make_timestamp(10, "00:00:00"), make_timestamp(10, "03:00:36"), 3.01),
        (make_timestamp(10, "03:00:36"), make_timestamp(12, "03:00:36"), 48.0),
    ]
    assert_rows_equal(result, [("Alder", *gap) for gap in gaps])


def test_as_of_excludes_rows_loaded_at_midnight_cutoff(spark, tmp_path):
    before_cutoff = {"loaded_at": make_timestamp(9, "23:59:59.999999")}
    history = [
        make_forecast_row(10, "12:00:00", loaded_at=make_timestamp(10, "00:00:00")),
        make_forecast_row(10, "12:00:01", **before_cutoff),
        make_forecast_row(
            10, "09:00:00", run_date=day(2), temperature=4.0, **before_cutoff
        ),
        make_forecast_row(10, "09:00:00", **before_cutoff),
        make_forecast_row(11, "08:59:59", **before_cutoff),
    ]
    listings = [{"run_date": day(day_num), "city": "Alder"} for day_num in (10, 10, 11)]
    result = series.forecast_as_of(
        spark, write_test_lake(tmp_path, history, city_listings=listings)
    )
    assert_rows_equal(
        result,
        [
            (day(10), "Alder", 2, day(2), "09:00:00", 4.0, None),
            (day(11), "Alder", *[None] * 5),
        ],
    )


def test_heat_threshold_is_inclusive_and_frost_threshold_is_exclusive(spark, tmp_path):
    highs = {1: 30.0, 2: 31.5, 3: 30.0, 4: 29.99, 5: 40.0, 6: 40.0, 8: 40.0}
    lows = {1: 0.0, 2: -0.01, 3: -7.0, 4: -1.0, 5: -1.0, 6: None, 7: -9.0}
    history = [
        make_forecast_row(day_num, "15:00:00", temperature=high)
        for day_num, high in highs.items()
    ]
    history += [
        make_forecast_row(day_num, "03:00:00", temperature=low)
        for day_num, low in lows.items()
    ]
    spells = [
        ("Alder", "heat", day(1), day(3), 3, 31.5),
        ("Alder", "frost", day(2), day(5), 4, -7.0),
    ]
    assert_rows_equal(
        series.heat_and_frost_spells(spark, write_test_lake(tmp_path, history)), spells
    )


def test_summary_ignores_superseded_rows_and_breaks_ties_by_code_point(spark, tmp_path):
    history = [
        make_forecast_row(
            9,
            "00:00:00",
            run_date=day(2),
            temperature=1.0,
            weathercode=200,
            weather_main="clear",
            pop=0.2,
        ),
        make_forecast_row(
            9, "00:00:00", temperature=99.0, windgust=99.0, weather_main="clear"
        ),
        make_forecast_row(
            9, "03:00:00", temperature=4.0, weathercode=699, weather_main="Snow"
        ),
        make_forecast_row(9, "06:00:00", weathercode=700),
    ]
    result = summaries.city_daily_summary(spark, write_test_lake(tmp_path, history))
    assert_rows_equal(
        result, [("Alder", day(9), 3, 1.0, 4.0, 2.5, None, 0.2, 2, "Snow")]
    )


def test_population_reverting_to_earlier_value_creates_new_version(spark, tmp_path):
    populations = [
        (1, "1,200"),
        (2, "1200"),
        (2, "5"),
        (3, "N/A"),
        (4, "900"),
        (6, "1,200"),
        (7, None),
    ]
    listings = [
        {"run_date": day(n), "country": "Norland", "city": "Alder", "population": text}
        for n, text in populations
    ]
    result = city_population_versions(
        spark, write_test_lake(tmp_path, [], city_listings=listings)
    )
    versions = [
        (day(1), day(4), 1, 1200),
        (day(4), day(6), 2, 900),
        (day(6), None, 3, 1200),
    ]
    assert_rows_equal(result, [("Norland", "Alder", *version) for version in versions])
