"""Tests for the five-task pipeline and archiving under interrupted, repeated and concurrent runs."""

from datetime import date

import pytest
from pyspark.sql.functions import expr

from clickledger import schemas
from clickledger.functions.clock import utc
from clickledger.plans.archive import archive_events, open_tier_store
from clickledger.plans.chain import FACT_WITH_RUN_NO, ScheduledPipeline
from clickledger.sources.location import table_location
from clickledger.sources.stored_table import StoredTable
from tests.builders import make_event, make_df, write_data_dir
from tests.comparison import collect_sorted_rows
from tests.failures import overtaken_by, stopping_before_commit_to

RUN_TIMESTAMPS = {1: utc("2024-03-12 00:55:00"), 2: utc("2024-03-12 01:00:00")}


@pytest.fixture
def chain(spark, tmp_path):
    jobs = [{"id": 7, "campaign_id": 4, "group_id": 2}]
    data_dir = write_data_dir(tmp_path, job=jobs, master_publisher=[{"id": 1}])
    events = StoredTable(spark, f"{tmp_path}/events", schemas.TRACKING)
    events.append(
        make_df(
            spark,
            schemas.TRACKING,
            [make_event("2024-01-01 09:00"), make_event("2030-01-01")],
        )
    )
    sources = (table_location(data_dir, name) for name in ("job", "master_publisher"))
    warehouse = StoredTable(spark, f"{tmp_path}/result", FACT_WITH_RUN_NO)
    return ScheduledPipeline(spark, *sources, events, f"{tmp_path}/staging", warehouse)


def run(pipeline, run_no):
    return pipeline.run(run_no, RUN_TIMESTAMPS[run_no], 30, seed=run_no)


def count_events_by_run_and_hour(pipeline):
    event_count = expr("sum(clicks + conversion + qualified + unqualified)")
    return collect_sorted_rows(
        pipeline.warehouse.read().groupBy("run_no", "Hour").agg(event_count)
    )


def test_pipeline_is_idempotent_across_interruptions_and_reruns(chain):
    chain.warehouse.create_if_absent()
    for path in (chain.events.path, chain.staging, chain.warehouse.path):
        with stopping_before_commit_to(path):
            run(chain, 1)
    assert chain.warehouse.mark("cursor") is None
    assert [result.run_no for result in run(chain, 2)] == [1, 2]
    assert run(chain, 2) == run(chain, 1) == []
    assert count_events_by_run_and_hour(chain) == [(1, 0, 30), (1, 9, 1), (2, 1, 30)]
    assert utc(chain.warehouse.mark("cursor")) == RUN_TIMESTAMPS[2]


def test_slower_concurrent_run_fails_with_commit_conflict(chain):
    with overtaken_by(lambda: run(chain, 1), StoredTable, "append"), pytest.raises(
        FileExistsError
    ):
        run(chain, 1)
    assert count_events_by_run_and_hour(chain) == [(1, 0, 30), (1, 9, 1)]
    assert chain.events.read().count() == 32


def test_interrupted_archive_resumes_without_losing_new_rows(spark, tmp_path):
    live = open_tier_store(spark, f"{tmp_path}/live")
    archive = open_tier_store(spark, f"{tmp_path}/archive")
    old_event = make_event("2024-01-01", bid=1.0)
    cutoff_date = date(2024, 2, 1)
    late_event = make_event("2024-01-01", bid=2.0, ts=utc("2024-02-01"))
    undated_event = make_event("2024-01-01", bid=3.0, ts=None, create_time="junk")
    live.append(
        make_df(
            spark, schemas.TRACKING, [old_event, old_event, late_event, undated_event]
        )
    )
    for table in (archive, live):
        with stopping_before_commit_to(table.path):
            archive_events(live, archive, cutoff_date)
        assert live.read().count() == 4

    live.append(make_df(spark, schemas.TRACKING, [old_event]))
    live.compact()
    assert archive_events(live, archive, cutoff_date) == [date(2024, 1, 1)]
    assert archive_events(live, archive, cutoff_date) == []
    assert collect_sorted_rows(archive.read(), "bid") == [(1.0,)] * 3
    assert collect_sorted_rows(live.read(), "bid") == [(2.0,), (3.0,)]
