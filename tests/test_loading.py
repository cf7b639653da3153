"""Test that a single parse and write populates both the target and quarantine tables."""

from pathlib import Path

import pytest

from forecast_lake.plans.load import CONTINENT_FILES, WIDE_FILES
from forecast_lake.plans.recovery import SimulatedCrash
from forecast_lake.sinks.loading import load_records
from forecast_lake.sinks.tables import AppendTable
from tests.support import naive_files
from tests.support.compare import assert_rows_equal
from tests.support.plans import plan_of


def expected_bad_record_keys(lake, layout):
    files = naive_files.get_staged_files(lake, layout.name)
    return [
        (f["file_id"], n)
        for f in files
        for n, row in enumerate(naive_files.parse_typed_records(f), 1)
        if row is None
    ]


@pytest.mark.parametrize(
    "layout, writes",
    [(WIDE_FILES, 1), (CONTINENT_FILES, 2)],
    ids=["skip records", "skip files"],
)
def test_records_are_read_once_and_never_cached(
    spark, awkward, out, storage, written, layout, writes
):
    files_df = layout.files(spark, awkward.path)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    target = AppendTable(spark, f"{out}/forecasts", layout.schema)
    load_records(
        layout.records(files_df.mapInArrow(count_rows, files_df.schema)),
        target,
        f"{out}/quarantine",
        layout.on_error,
    )
    assert (rows_read.value, len(written)) == (files_df.count(), writes)
    assert not any(df.is_cached or "InMemoryRelation" in plan_of(df) for df in written)
    assert_rows_equal(target.read(), naive_files.load(awkward, layout.name))
    quarantined_df = AppendTable.open(spark, f"{out}/quarantine").read()
    assert_rows_equal(
        quarantined_df.select("file_id", "record_no"),
        expected_bad_record_keys(awkward, layout),
    )
    committed_files = [*target.read().inputFiles(), *quarantined_df.inputFiles()]
    assert len(list(Path(out).rglob("part-*.parquet"))) == len(committed_files)


@pytest.mark.parametrize("failure", [SimulatedCrash, RuntimeError])
def test_retry_completes_load_interrupted_between_commits(
    spark, awkward, out, storage, failure
):
    def fail(_):
        raise failure

    records_df = WIDE_FILES.records(WIDE_FILES.files(spark, awkward.path))
    target = AppendTable(spark, f"{out}/forecasts", WIDE_FILES.schema)
    with pytest.raises(failure):
        load_records(
            records_df, target, f"{out}/quarantine", WIDE_FILES.on_error, "batch", fail
        )
    assert target.read().isEmpty()
    for _ in range(2):
        load_records(
            records_df, target, f"{out}/quarantine", WIDE_FILES.on_error, "batch"
        )
    input_count = sum(
        len(naive_files.records(file["content"])[1:])
        for file in naive_files.get_staged_files(awkward, "load28")
    )
    assert (
        target.read().count()
        + AppendTable.open(spark, f"{out}/quarantine").read().count()
        == input_count
    )
