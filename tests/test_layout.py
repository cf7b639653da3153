"""Test that jobs return the same rows from a pre-parsed, bucketed lake without reparsing or shuffling it."""

import re

import pytest

from forecast_lake.definitions import get_sql_definitions
from forecast_lake.jobs import JOBS
from forecast_lake.operators import joins, pages
from forecast_lake.operators.payload_shapes import LENIENT_WIDE, NARROW, WIDE
from forecast_lake.operators.payloads import validate_responses
from forecast_lake.plans import daily
from forecast_lake.plans.extract import join_listing_responses
from forecast_lake.plans.layout import arrange_lake
from forecast_lake.session import PREFERRED_SETTINGS
from forecast_lake.sinks.tables import SchemaMismatchError
from forecast_lake.sources.lake import read_table
from forecast_lake.workspace import materialize
from tests.support import naive_payloads as naive
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.lakes import Lake
from tests.support.plans import get_columns_per_exchange, plan_of

PARSER_PATTERN = "from_json|parseJson|Python"


@pytest.fixture(scope="module")
def arranged(spark, lake, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("arranged lake"))
    arrange_lake(spark, lake.path, path, buckets=3)
    return path


def landed_side(joined) -> str:
    """Return the physical plan for the right side of the outermost sort-merge join."""
    indent, subplan = re.search(
        r"^( *)\+- SortMergeJoin(.*)", plan_of(joined), re.M | re.S
    ).groups()
    return subplan.partition(f"\n{indent}   +- ")[2]


@pytest.mark.parametrize(
    "shape, name", [(NARROW, "narrow"), (WIDE, "wide"), (LENIENT_WIDE, "lenient")]
)
def test_preparsed_and_raw_payloads_validate_identically(
    spark, lake, arranged, shape, name
):
    tables = (
        read_table(spark, path, "forecast_responses") for path in (arranged, lake.path)
    )
    preparsed_df, raw_df = (validate_responses(table, shape) for table in tables)
    verdicts = [
        (row["response_id"], naive.validate_response(row, name)[0])
        for row in lake["forecast_responses"]
    ]
    assert_rows_equal(preparsed_df.select("response_id", "verdict"), verdicts)
    select_exprs = [
        "response_id",
        "to_json(entries) AS entries",
        "to_json(place) AS place",
    ]
    assert_rows_equal(
        preparsed_df.selectExpr(*select_exprs),
        collect_rows(raw_df.selectExpr(*select_exprs)),
    )
    assert (
        preparsed_df.schema.simpleString() == raw_df.schema.simpleString()
        and not re.search(PARSER_PATTERN, plan_of(preparsed_df))
    )


def test_bucketed_join_side_is_not_shuffled_or_parsed(spark, arranged, configure):
    configure(PREFERRED_SETTINGS | {"spark.sql.shuffle.partitions": "200"})
    countries_df = materialize(
        pages.select_countries(
            pages.parse_index(read_table(spark, arranged, "index_pages"))
        ),
        "test",
    )
    joined_pages_df = pages.join_city_pages(
        countries_df, read_table(spark, arranged, "city_pages")
    )
    joined_responses_df = join_listing_responses(
        read_table(spark, arranged, "city_listings"), arranged, NARROW
    )
    for plan in map(landed_side, (joined_pages_df, joined_responses_df)):
        assert "Bucketed: true" in plan and "body#" not in plan
        assert not re.search(rf"\bExchange|{PARSER_PATTERN}", plan)
    assert "Sort [" not in landed_side(joined_pages_df)


def test_flatten_reads_only_required_fields(spark, arranged):
    (read_schema,) = re.findall(
        "ReadSchema: .*", plan_of(JOBS["flatten_narrow"](spark, arranged), "formatted")
    )
    assert (
        "temperature" in read_schema
        and "feels_like" not in read_schema
        and "body" not in read_schema
    )


@pytest.mark.parametrize("max_keys", [10**6, 0], ids=["hashes", "filter"])
def test_prefiltered_response_scan_reads_only_required_fields(
    spark, lake, arranged, monkeypatch, written, max_keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", max_keys)
    assert_rows_equal(
        JOBS["extract_city_forecasts"](spark, arranged),
        naive.narrow_rows_for_listings(lake, lake["city_listings"]),
    )
    plans = "".join(plan_of(df, "formatted") for df in written)
    (read_schema,) = re.findall("ReadSchema: .*payload.*", plans)
    assert (
        "temperature" in read_schema
        and "feels_like" not in read_schema
        and "body" not in read_schema
    )


def test_prefilter_does_not_duplicate_or_shuffle_rows_with_nested_columns(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(6).selectExpr("id % 3 AS id", "struct(id AS value) AS _wanted")
    filtered_df = joins.prefilter_by_keys(
        df, spark.range(10).selectExpr("id % 2 * 2 AS id"), ["id"]
    )
    assert filtered_df.columns == df.columns and not get_columns_per_exchange(
        filtered_df
    )
    assert_rows_equal(filtered_df.select("_wanted.value"), zip([0, 2, 3, 5]))


def test_daily_load_on_bucketed_lake_matches_reference(spark, lake, arranged):
    assert_rows_equal(
        daily.daily_load_wide(spark, arranged), naive.expected_daily_wide(lake)
    )


def test_arrange_lake_rerun_appends_only_new_rows(
    spark, awkward, tmp_path, out, storage
):
    id_columns = {"city_pages": "page_id", "forecast_responses": "response_id"}
    for step in (2, 1, 1):
        tables = {
            name: [row for row in awkward[name] if row[column] % step == 0]
            for name, column in id_columns.items()
        }
        lake = Lake.write(tmp_path / "lake", **tables)
        assert_rows_equal(
            arrange_lake(spark, lake.path, out, buckets=2),
            lake.sql(get_sql_definitions()["arrange_lake"]),
        )
    assert (
        len(list(tmp_path.glob("out/forecast_responses.parquet/**/part-*.parquet")))
        == 4
    )
    with pytest.raises(SchemaMismatchError):
        arrange_lake(spark, lake.path, out, buckets=5)
    with pytest.raises(ValueError, match="origin"):
        arrange_lake(spark, awkward.path, out)
