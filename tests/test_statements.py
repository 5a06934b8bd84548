"""Check that every job with a plain SQL equivalent returns exactly the same result as that SQL."""

import pytest

from clickledger.catalog import discover_folder_jobs
from clickledger.statements import load_statements
from tests.comparison import assert_same_table, run_sql
from tests.side_by_side import started_jobs

JOBS = discover_folder_jobs()
SQL_STATEMENTS = load_statements()


@pytest.fixture(scope="module")
def runs(spark, request):
    with started_jobs(spark, request, JOBS) as futures:
        yield futures


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", sorted(JOBS.keys() & SQL_STATEMENTS.keys()))
def test_job_matches_reference_sql(runs, request, name, folder):
    expected = run_sql(SQL_STATEMENTS[name], request.getfixturevalue(folder))
    assert expected.num_rows or folder == "empty_dir"
    assert_same_table(runs[name, folder].result(), expected)


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize("name", sorted(JOBS.keys() - SQL_STATEMENTS.keys()))
def test_job_without_reference_sql_returns_no_rows_for_empty_input(runs, name, folder):
    assert runs[name, folder].result().num_rows == 0
