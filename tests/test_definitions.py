"""Compare each job that has a SQL definition with the result of running that SQL in DuckDB."""

import pytest

from forecast_lake.definitions import get_sql_definitions
from forecast_lake.jobs import JOBS
from tests.support.compare import assert_rows_equal


@pytest.mark.parametrize("name", get_sql_definitions())
def test_job_matches_sql_definition(spark, lake, name):
    expected = lake.sql(get_sql_definitions()[name])
    result = JOBS[name](spark, lake.path)
    assert_rows_equal(result, expected)
    assert all(list(row) == result.columns for row in expected[:1])
