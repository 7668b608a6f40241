"""Test every job that has a SQL equivalent against DuckDB, on typical and edge-case tables."""

import pytest

from tablelab.plans.catalog import STATEMENTS
from tests.support import JobResults, assert_matches_sql


@pytest.fixture(scope="module", params=["sample", "awkward", "constant", "empty"])
def results(request, spark):
    return JobResults(spark, request.getfixturevalue(request.param), STATEMENTS)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(results, name):
    assert_matches_sql(results.table(name), results.duck, STATEMENTS[name])
