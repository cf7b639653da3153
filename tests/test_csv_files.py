"""Test reading, writing and loading CSV files."""

import gzip
import random
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from forecast_lake import schemas
from forecast_lake.formats import CSV
from forecast_lake.jobs import JOBS
from forecast_lake.operators.records import OnError, explode_records
from forecast_lake.plans.load import BASIC_FILES, CONTINENT_FILES, load_large_file
from forecast_lake.plans.upkeep import export_by_continent
from forecast_lake.sinks.folders import Folder
from forecast_lake.sinks.loading import load_records
from forecast_lake.sinks.single_file import write_single_file
from forecast_lake.sinks.tables import AppendTable, publish
from forecast_lake.sources import csv_files, csv_ranges
from forecast_lake.sources.csv_files import (
    scan_csv,
    scan_documents,
    scan_lookup,
    scan_records,
)
from tests.support import naive_files
from tests.support.awkward import csv_text
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.plans import get_columns_per_exchange

SCHEMA = schemas.columns(city=schemas.TEXT, code=schemas.INT)


def write_files(folder, **contents):
    folder.mkdir(exist_ok=True)
    for name, content in contents.items():
        (folder / f"{name}.csv").write_text(content)
    return [str(folder / f"{name}.csv") for name in contents]


def test_csv_round_trip_preserves_edge_case_strings(spark, out):
    texts = [
        "a\rb",
        "a\r\nb",
        "\n",
        " a ",
        '"',
        '""',
        'a"b',
        '" ',
        "a\\",
        '\\"',
        "#x",
        "\ufeffa",
        "\0",
    ]
    rows = [
        (text, n if n % 2 else None)
        for n, text in enumerate([*texts, "NA", "null", "0450", "city", None])
    ]
    assert_rows_equal(
        publish(spark.createDataFrame(rows, SCHEMA), out, file_format=CSV), rows
    )


def test_scan_csv_skips_blank_files_and_raises_on_missing_file(spark, tmp_path):
    paths = write_files(
        tmp_path, full="city,code\nNA,1\n", blank="", line="\n", header="city,code\n"
    )
    assert_rows_equal(scan_csv(spark, paths, SCHEMA), [("NA", 1)])
    assert_rows_equal(scan_csv(spark, paths[1:], SCHEMA), [])
    assert scan_csv(spark, paths[0]).dtypes == [("city", "string"), ("code", "int")]
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        scan_csv(spark, [*paths, str(tmp_path / "absent.csv")], SCHEMA)


def test_scan_lookup_preserves_row_order_and_matches_columns_by_name(spark, tmp_path):
    first_path, _ = write_files(
        tmp_path,
        first="Continent,note,cca2\nAfrica,,NA\n,x,NA\n",
        second="cca2,continent\n",
    )
    assert_rows_equal(
        scan_lookup(spark, first_path, schemas.CONTINENT_BY_CODE),
        [(1, "NA", "Africa"), (2, "NA", None)],
    )
    with pytest.raises(ValueError, match="exactly one file"):
        scan_lookup(spark, str(tmp_path), schemas.CONTINENT_BY_CODE)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        scan_lookup(spark, str(tmp_path / "absent.csv"), schemas.CONTINENT_BY_CODE)


@pytest.mark.parametrize(
    "on_error, codes", [(OnError.SKIP_FILE, [1, 2]), (OnError.SKIP_RECORD, [1, 2, 3])]
)
def test_load_applies_error_policy_and_quarantines_bad_records(
    spark, tmp_path, out, on_error, codes
):
    write_files(
        tmp_path / "stage",
        sound='h,h\n"a\nb",1\nc,2\n',
        faulty="h,h\nd,3\ne,calm\nshort\nf,4,surplus\n",
    )
    target = AppendTable(spark, f"{out}/table", SCHEMA)
    load_records(
        scan_records(spark, str(tmp_path / "stage"), SCHEMA),
        target,
        f"{out}/quarantine",
        on_error,
    )
    assert_rows_equal(target.read().select("code"), [(code,) for code in codes])
    quarantine_df = spark.read.parquet(f"{out}/quarantine").selectExpr(
        "endswith(file_id, 'faulty.csv')", "fields"
    )
    assert_rows_equal(
        quarantine_df,
        [(True, ["e", "calm"]), (True, ["short"]), (True, ["f", "4", "surplus"])],
    )


def test_exported_continent_partition_is_readable_independently(spark, awkward, out):
    exported_df = export_by_continent(spark, awkward.path, out)
    (partition_dir,) = Path(out).glob("forecasts/*/continent_folder=North+America")
    expected = collect_rows(exported_df.filter("continent = 'North America'"))
    assert expected
    assert_rows_equal(scan_csv(spark, str(partition_dir), exported_df.schema), expected)


@pytest.mark.parametrize(
    "name",
    """export_by_continent scrape_city_directory scrape_routed_directory extract_city_forecasts extract_by_continent
    transform_basic_columns transform_add_continent merge_continent_files""".split(),
)
def test_spark_csv_reader_sees_only_latest_output_after_rerun(
    spark, awkward, out, name
):
    JOBS[name](spark, awkward.path, out)
    rerun_df = JOBS[name](spark, awkward.path, out)
    path = f"{out}/cities" if name.startswith("scrape") else f"{out}/forecasts"
    csv_df = spark.read.csv(path, header=True, escape='"', multiLine=True)
    assert len(collect_rows(csv_df)) == rerun_df.count() > 0


@pytest.mark.parametrize(
    "layout", [BASIC_FILES, CONTINENT_FILES], ids=["by name", "by position"]
)
@pytest.mark.parametrize("schemes", ["file", "none"], ids=["in place", "by lines"])
def test_split_scan_matches_whole_file_scan(
    spark, awkward, tmp_path, configure, monkeypatch, layout, schemes
):
    contents = [
        file["content"] for file in naive_files.get_staged_files(awkward, layout.name)
    ]
    multiline_csv = csv_text(
        [layout.schema.names, *[["a\n" * 3000 + '"\n\n', "", "x\ny"]] * 3]
    )
    for file_no, content in enumerate(
        [*contents, "\n".join(contents * 3), multiline_csv]
    ):
        (tmp_path / f"{file_no}.csv").write_bytes(content.encode())
    whole_file_df = layout.scan(spark, str(tmp_path)).dropna(subset="record_no")
    expected = collect_rows(whole_file_df)

    configure(
        {
            "spark.sql.files.maxPartitionBytes": "5000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    configure({csv_files.SCHEMES_SETTING: schemes})
    monkeypatch.setattr(csv_files, "_RECORDS_PER_DOCUMENT", 2)
    monkeypatch.setattr(csv_ranges, "MAX_BLOCK_BYTES", 5000)
    monkeypatch.setattr(csv_ranges, "PIECE_BYTES", 100)
    assert_rows_equal(
        layout.scan(spark, str(tmp_path), max_bytes=0).dropna(subset="record_no"),
        expected,
    )


@pytest.mark.parametrize("block_bytes", [1, 2, 7])
def test_split_scan_handles_block_boundary_at_any_byte(
    spark, tmp_path, monkeypatch, block_bytes
):
    rng = random.Random(block_bytes)
    folder = tmp_path / "the team's 100% é"
    tokens = ["a", "é", ",", "\n", "\r\n", "\n\n", "\r", '""', '"\n"', '"x""\r\n\n,"']
    folder.mkdir()
    for num_tokens in range(40):
        (folder / f"{num_tokens}.csv").write_bytes(
            "".join(rng.choices(tokens, k=num_tokens)).encode()
        )

    def read_records(**options):
        return explode_records(scan_documents(spark, str(folder), **options)).dropna(
            subset="record_no"
        )

    original_in_tasks = csv_ranges._in_tasks
    monkeypatch.setattr(
        csv_ranges,
        "_in_tasks",
        lambda df, num_tasks, *args: original_in_tasks(df, 4, *args),
    )
    monkeypatch.setattr(csv_ranges, "MAX_BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(csv_ranges, "PIECE_BYTES", 3)
    assert_rows_equal(read_records(max_bytes=0), collect_rows(read_records()))


@pytest.mark.parametrize("name", ["merged.csv", "merged.csv.gz"])
def test_large_file_loads_in_parallel_with_record_numbers(
    spark, sample, tmp_path, out, monkeypatch, written, name
):
    content = "\n".join(
        file["content"] for file in naive_files.get_staged_files(sample, "load28")
    )
    file_bytes = (
        gzip.compress(content.encode()) if name.endswith(".gz") else content.encode()
    )
    (tmp_path / name).write_bytes(file_bytes)
    monkeypatch.setattr(csv_ranges, "MAX_BLOCK_BYTES", len(content) // 10)
    loaded_df = load_large_file(spark, str(tmp_path / name), out)

    records = list(
        naive_files.parse_typed_records(
            {"file_id": 0, "layout": "load28", "content": content}
        )
    )
    assert_rows_equal(loaded_df, filter(None, records))
    expected_rejects = [
        (record_no,) for record_no, record in enumerate(records, 1) if not record
    ]
    assert_rows_equal(
        spark.read.parquet(f"{out}/quarantine").select("record_no"), expected_rejects
    )
    assert expected_rejects and (tmp_path / name).read_bytes() == file_bytes
    if name.endswith(".csv"):
        (written_df,) = written
        assert not any(
            {"content", "value", "record", "fields", "city"} & columns
            for columns in get_columns_per_exchange(written_df)
        )
        assert len(loaded_df.inputFiles()) >= 10


def test_write_single_file_preserves_line_order(spark, tmp_path):
    lines_df = spark.range(0, 1000, 1, 12).selectExpr("concat('é\\r\\n', id)")
    write_single_file(lines_df, str(tmp_path), "parts.txt")
    folder = Folder(spark, str(tmp_path))
    folder.concatenate(["parts.txt"] * 2, "twice.txt")
    assert (
        folder.read_text("twice.txt")
        == "".join(f"é\r\n{number}\n" for number in range(1000)) * 2
    )
    with pytest.raises(FileExistsError):
        write_single_file(lines_df, str(tmp_path), "parts.txt")
