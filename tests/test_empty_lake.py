"""Every job must succeed on an empty lake and return a DataFrame with columns but no rows."""

import pytest

from forecast_lake.jobs import JOBS
from tests.support.lakes import Lake


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return Lake.write(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_empty_result(spark, empty, name):
    result = JOBS[name](spark, empty.path)
    assert result.columns and result.collect() == []
