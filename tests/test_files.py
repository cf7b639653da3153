"""Test the transform and load jobs against the standard library's CSV reader."""

import re
from collections import defaultdict

from forecast_lake import schemas
from forecast_lake.plans import load, transform
from forecast_lake.plans.deliveries import load_batches_once
from forecast_lake.reports.profiles import csv_type_inference
from tests.support import naive_files as naive
from tests.support.compare import assert_rows_equal, read_snapshot
from tests.support.naive_payloads import nullify_empty_strings, left_join_continents

BASIC_COLUMNS = schemas.BASIC_FORECAST.names


def expected_extraction(lake, columns):
    """Return the rows of extracted files that contain all ``columns``, and the IDs of the rejected files."""
    files = naive.get_staged_files(lake, "extract10")
    valid_files = [
        file for file in files if set(columns) <= set(naive.read_header(file))
    ]
    rows = [row for file in valid_files for row in naive.by_name(file, columns)]
    return rows, [(file["file_id"],) for file in files if file not in valid_files]


def expected_bad_record_keys(lake, layout):
    return [
        (file["file_id"], record_no)
        for file in naive.get_staged_files(lake, layout)
        for record_no, row in enumerate(naive.parse_typed_records(file), 1)
        if row is None
    ]


def read_quarantined_record_keys(spark, out):
    return (
        spark.read.parquet(f"{out}/quarantine").select("file_id", "record_no").dropna()
    )


def test_basic_columns_and_rejected_files(spark, lake, out):
    rows, rejected_ids = expected_extraction(lake, BASIC_COLUMNS)
    assert_rows_equal(transform.transform_basic_columns(spark, lake.path, out), rows)
    assert_rows_equal(
        read_snapshot(spark, f"{out}/rejects").select("source_id"), rejected_ids
    )


def test_add_continent(spark, lake):
    rows, _ = expected_extraction(lake, [*BASIC_COLUMNS, "country"])
    assert_rows_equal(
        transform.transform_add_continent(spark, lake.path),
        nullify_empty_strings(left_join_continents(lake, rows)),
    )


def test_merge_continent_files(spark, lake, out):
    files_by_run = defaultdict(dict)
    for file in naive.get_staged_files(lake, "branch28"):
        files_by_run[file["run_id"]][file["file_name"]] = file
    expected, rejects = [], []
    for run_id, files in files_by_run.items():
        rejects += [
            (run_id, "blank") for file in files.values() if not naive.read_header(file)
        ]
        if len(files) < 6:
            rejects.append((run_id, "incomplete"))
            continue
        has_continent = any(
            "Continent" in naive.read_header(file) for file in files.values()
        )
        for file in files.values():
            for row in naive.by_name(file, [*schemas.WIDE_FORECAST.names, "Continent"]):
                expected.append(
                    row
                    | {
                        "run_id": run_id,
                        "continent": row["Continent"] if has_continent else "Unknown",
                    }
                )
    assert_rows_equal(transform.merge_continent_files(spark, lake.path, out), expected)
    assert_rows_equal(
        read_snapshot(spark, f"{out}/rejects").select("run_id", "reason"), rejects
    )


def test_relational_load(spark, lake, out):
    assert_rows_equal(
        load.load_relational_table(spark, lake.path, out), naive.load(lake, "load7")
    )
    assert_rows_equal(
        read_quarantined_record_keys(spark, out),
        expected_bad_record_keys(lake, "load7"),
    )


def test_bulk_load_skipping_files(spark, lake, out):
    assert_rows_equal(
        load.bulk_load_skip_file(spark, lake.path, out), naive.load(lake, "load9")
    )
    assert_rows_equal(
        read_quarantined_record_keys(spark, out),
        expected_bad_record_keys(lake, "load9"),
    )


def test_bulk_load_skipping_records(spark, lake, out):
    assert_rows_equal(
        load.bulk_load_skip_rows(spark, lake.path, out), naive.load(lake, "load28")
    )
    assert_rows_equal(
        read_quarantined_record_keys(spark, out),
        expected_bad_record_keys(lake, "load28"),
    )


def test_load_ignores_previously_staged_files(spark, awkward, sample, out):
    load.bulk_load_skip_file(spark, sample.path, out)
    expected = naive.load(sample, "load9") + naive.load(awkward, "load9")
    assert_rows_equal(load.bulk_load_skip_file(spark, awkward.path, out), expected)


def test_bulk_load_report(spark, lake):
    expected = []
    for file in naive.get_staged_files(lake, "load9") + naive.get_staged_files(
        lake, "load28"
    ):
        records = list(naive.parse_typed_records(file))
        bad_count = records.count(None)
        loaded_count = len(naive.expected_loaded_rows(file))
        state = (
            "empty"
            if not records
            else "loaded" if not bad_count else "partial" if loaded_count else "failed"
        )
        first_bad_record_no = records.index(None) + 1 if bad_count else None
        expected.append(
            (
                file["file_id"],
                file["layout"],
                len(records),
                bad_count,
                first_bad_record_no,
                loaded_count,
                state,
            )
        )
    assert_rows_equal(load.bulk_load_report(spark, lake.path), expected)


def test_each_run_is_loaded_at_most_once(spark, lake, out):
    committed_run_ids, expected, rows = set(), [], []
    for file in naive.get_staged_files(lake, "load9"):
        records = list(naive.parse_typed_records(file))
        if file["run_id"] in committed_run_ids:
            action = "skipped"
        else:
            action = (
                "empty"
                if not records
                else "committed" if all(records) else "rolled_back"
            )
        if action == "committed":
            committed_run_ids.add(file["run_id"])
            rows += records
        expected.append(
            (
                file["file_id"],
                file["run_id"],
                action,
                len(records) if action == "committed" else 0,
            )
        )
    assert_rows_equal(load_batches_once(spark, lake.path, out), expected)
    assert_rows_equal(spark.read.parquet(f"{out}/forecasts").drop("batch"), rows)


def test_unify_table_versions(spark, lake):
    def try_parse_date(text):
        try:
            return naive.cast_value(text or "", schemas.DATE)
        except ValueError:
            return None

    rows = [
        row | {"continent": "Unknown"} for row in naive.load(lake, "load7")
    ] + naive.load(lake, "load9")
    for row in naive.load(lake, "load28"):
        degrees = None if row["winddirection"] is None else float(row["winddirection"])
        rows.append(
            row | {"date": try_parse_date(row["date"]), "winddirection": degrees}
        )
    null_defaults = dict.fromkeys(schemas.WIDE_FORECAST.names)
    assert_rows_equal(
        load.unify_table_versions(spark, lake.path),
        [null_defaults | row for row in rows],
    )


def test_type_inference(spark, lake):
    def infer_type(values):
        patterns = {
            "bigint": r"[+-]?\d{1,18}",
            "double": r"[+-]?(\d+|\d+\.\d*|\.\d+)([eE][+-]?\d+)?",
        }
        matching_types = (
            name
            for name, pattern in patterns.items()
            if all(re.fullmatch(pattern, v, re.ASCII) for v in values)
        )
        return next(matching_types, "string") if values else "empty"

    expected = []
    for file in lake["staged_files"]:
        records = naive.records(file["content"])[1:]
        for pos, name in enumerate(naive.read_header(file)):
            values = [
                record[pos] for record in records if pos < len(record) and record[pos]
            ]
            expected.append(
                (
                    file["file_id"],
                    pos,
                    file["layout"],
                    name,
                    infer_type(values),
                    len(records) - len(values),
                )
            )
    assert_rows_equal(csv_type_inference(spark, lake.path), expected)
