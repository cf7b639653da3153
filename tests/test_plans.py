"""Physical plan properties that matter at scale and cannot be verified from results on small datasets."""

import inspect
import re

import pytest

from forecast_lake.jobs import JOBS
from forecast_lake.operators import partitions, records
from forecast_lake.plans.load import WIDE_FILES
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.plans import plan_of, get_shuffled_columns

LAZY_JOBS = [
    name for name, job in JOBS.items() if "out" not in inspect.signature(job).parameters
]


def test_flatten_shuffles_once_and_pushes_down_filter(spark, sample):
    df = JOBS["flatten_narrow"](spark, sample.path)
    assert plan_of(df).count("Exchange hashpartitioning") == 1
    assert "LessThan(status,400)" in plan_of(df, "formatted")


def test_report_prunes_columns_and_aggregates_before_shuffle(spark, sample):
    plan = plan_of(JOBS["wind_rose"](spark, sample.path), "formatted")
    (columns,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert (
        re.findall(r"(\w+):", columns)
        == "row_id run_date city date hour windspeed winddirection country".split()
    )
    assert "partial_max_by" in plan


def test_ranking_applies_window_group_limit_before_shuffle(spark, sample):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        plan_of(JOBS["extreme_cities"](spark, sample.path)),
    )


@pytest.mark.parametrize(
    "name, python_steps",
    {
        "daily_load_first_country": 2,
        "daily_load_thirty_countries": 2,
        "daily_load_continent": 2,
        "daily_load_wide": 2,
        "flatten_narrow": 0,
        "flatten_wide": 0,
        "extract_by_continent": 0,
        "transform_add_continent": 0,
        "merge_continent_files": 0,
        "load_relational_table": 0,
        "bulk_load_skip_file": 0,
        "bulk_load_skip_rows": 0,
        "city_daily_summary": 0,
    }.items(),
)
def test_job_parses_once_and_does_not_shuffle_raw_text(
    spark, awkward, written, name, python_steps
):
    dfs = [JOBS[name](spark, awkward.path), *written]
    plans = "".join(map(plan_of, dfs))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plans
    )
    assert len(re.findall("ArrowEvalPython|InArrow", plans)) == python_steps
    assert plans.count("from_json(") <= 1
    assert not re.search(r"Aggregate.*\b(body|content)#", plans)
    assert not any({"body", "content"} & get_shuffled_columns(df) for df in dfs)


def test_only_records_from_oversized_files_are_shuffled(spark, awkward, monkeypatch):
    files_df = WIDE_FILES.files(spark, awkward.path)
    expected = collect_rows(
        records.explode_records(files_df).select("file_id", "record_no")
    )
    monkeypatch.setattr(partitions, "_MIN_BYTES_OF_A_SPLIT", 0)
    monkeypatch.setattr(records, "OVERSIZED_BYTES", 600)
    exploded_df = records.explode_records(files_df).select("file_id", "record_no")
    regular_plan, oversized_plan = plan_of(exploded_df).split("Exchange")
    assert "FileScan" in regular_plan and re.search(
        r"Filter .*octet_length\(content#\d+\) > 600", oversized_plan
    )
    assert_rows_equal(exploded_df, expected)
