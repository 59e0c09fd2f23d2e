"""Test that every job with reference SQL returns the same result as that query."""

from functools import partial

import pytest

from gridcast.catalogue import JOBS
from gridcast.definitions import has_sql
from tests.support import assert_same_rows, run_reference_sql, started


@pytest.fixture(scope="module")
def folders(small_tables, awkward):
    return {"small": small_tables, "awkward": awkward}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    def run_job(name, tables):
        return JOBS[name](spark, folders[tables]).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    with started(
        {(case["name"], case["tables"]): partial(run_job, **case) for case in cases}
    ) as futures:
        yield futures


@pytest.mark.parametrize("tables", ["small", "awkward"])
@pytest.mark.parametrize("name", [name for name in JOBS if has_sql(name)])
def test_job_matches_reference_sql(results, folders, name, tables):
    expected = run_reference_sql(folders[tables], name)
    assert expected.num_rows > 0
    assert_same_rows(results[name, tables].result(), expected)
