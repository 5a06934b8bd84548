"""Check that corpus jobs expressible in plain SQL exactly match their reference queries."""

import pytest

from clickledger.llm import jobs, statements
from tests.comparison import assert_same_table, run_sql
from tests.side_by_side import started_jobs

SQL_STATEMENTS = {
    "line_dedup": statements.LINE_DEDUP,
    "substring_dedup": statements.SUBSTRING_DEDUP,
    "minhash_near_dedup": statements.NEAR_DUPLICATE_GROUPS,
    "benchmark_decontamination": statements.BENCHMARK_CONTAMINATION,
    "exact_top_k": statements.TOP_NEIGHBOURS,
}


@pytest.fixture(scope="module")
def runs(spark, request):
    with started_jobs(spark, request, vars(jobs)) as futures:
        yield futures


@pytest.mark.parametrize("folder", ["sample_dir"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_reference_sql(runs, sample_dir, name, folder):
    assert_same_table(
        runs[name, folder].result(), run_sql(SQL_STATEMENTS[name], sample_dir)
    )
