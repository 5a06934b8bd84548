"""Run a test module's jobs concurrently, since each job uses only one core on small tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from clickledger.catalog import FolderJob

_NUM_THREADS = 6


@contextmanager
def started_jobs(
    spark: SparkSession, request: pytest.FixtureRequest, jobs: Mapping[str, FolderJob]
) -> Iterator[dict[tuple[str, str], Future[pa.Table]]]:
    """Submit a job for each selected test in the module that uses the requesting fixture.

    Yield futures keyed by the test's ``name`` (job) and ``folder`` (data directory fixture).
    """

    def run_job(name: str, data_dir: str) -> pa.Table:
        return jobs[name](spark, data_dir).toArrow()

    cases = [
        (test.callspec.params["name"], test.callspec.params["folder"])
        for test in request.session.items
        if test.module is request.module and request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(_NUM_THREADS) as pool:
        yield {
            (name, dir_fixture): pool.submit(
                run_job, name, request.getfixturevalue(dir_fixture)
            )
            for name, dir_fixture in cases
        }
        pool.shutdown(cancel_futures=True)
