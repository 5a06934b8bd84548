"""Check that a small late batch does not shuffle or rewrite the rest of a large date partition."""

from datetime import datetime, timedelta

import pytest

from clickledger import schemas
from clickledger.functions.clock import utc
from clickledger.operators import joins
from clickledger.plans.event_table import open_event_store, upsert_events
from clickledger.plans.refresh import open_fact_store, refresh_fact
from clickledger.sources.location import Location, read_table
from clickledger.streaming.click_bursts import ClickBurstJob
from clickledger.streaming.hourly_fact import HourlyFactJob
from clickledger.streaming.ingest import IngestJob
from clickledger.streaming.unexplained_conversions import UnattributedConversionJob
from tests.builders import make_event, make_df, write_data_dir
from tests.costs import moved_rows

FULL_DAY_EVENTS = [
    make_event(
        datetime(2024, 1, 1) + timedelta(seconds=4 * n), event_type, job_id=n + 1
    )
    for n, event_type in enumerate(["click", "conversion"] * 10_000)
]
CORRECTIONS = [
    {**row, "ts": row["ts"] + timedelta(days=2)} for row in FULL_DAY_EVENTS[:2_000]
]
RETRIED_EVENT = {**FULL_DAY_EVENTS[5_000], "bid": 2.0, "ts": utc("2024-01-05")}
LATE_EVENTS = [
    RETRIED_EVENT,
    make_event(FULL_DAY_EVENTS[9_001]["ts"], job_id=9_002, ts=utc("2024-01-05")),
]


@pytest.fixture(autouse=True, params=["broadcast", "screened"])
def route(request, monkeypatch, configure):
    """Select the join strategy. Disable auto-broadcast, which would hide a stored-row shuffle."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "2",
        }
    )
    if request.param == "screened":
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)


def assert_late_batch_is_cheap(spark, apply_batch):
    for batch_id, rows in enumerate([FULL_DAY_EVENTS, CORRECTIONS]):
        apply_batch(make_df(spark, schemas.TRACKING, rows), batch_id)
    with moved_rows(spark) as row_counts:
        apply_batch(make_df(spark, schemas.TRACKING, LATE_EVENTS), 2)
    assert 0 < row_counts["written"] <= 10 and row_counts["shuffled"] < 200


@pytest.mark.parametrize(
    ("kind", "rows"),
    [
        (HourlyFactJob, 20_000),
        (IngestJob, 20_002),
        (ClickBurstJob, 0),
        (UnattributedConversionJob, 9_999),
    ],
)
def test_streaming_jobs_process_late_batch_incrementally(spark, tmp_path, kind, rows):
    jobs_location = Location(f"{tmp_path}/jobs")
    jobs_location.create_if_absent(spark, schemas.JOB)
    job = kind(
        spark,
        Location(),
        f"{tmp_path}/job",
        *([jobs_location] if kind is HourlyFactJob else []),
    )

    def apply_batch(batch_df, batch_id):
        job.tracking = lambda: batch_df
        job.apply(job.rows(), batch_id)

    assert_late_batch_is_cheap(spark, apply_batch)
    assert job.result().count() == rows


def apply_clicks(job, rows, batch_id):
    job.tracking = lambda: make_df(job.spark, schemas.TRACKING, rows)
    job.apply(job.rows(), batch_id)


def test_click_burst_job_scans_state_once_per_batch(spark, tmp_path):
    job = ClickBurstJob(spark, Location(), str(tmp_path))
    clicks = FULL_DAY_EVENTS[::2]
    apply_clicks(job, clicks + [RETRIED_EVENT] * 19, 0)
    with moved_rows(spark) as row_counts:
        apply_clicks(job, LATE_EVENTS, 1)
    assert row_counts["read"] < len(clicks) + 200
    assert [burst.clicks for burst in job.result().collect()] == [21]


def test_ingest_shuffles_large_batch_at_most_twice(spark, tmp_path):
    """Each event is shuffled once for deduplication and once to repartition for the write."""
    job = IngestJob(spark, Location(), str(tmp_path))
    job.apply(
        make_df(spark, schemas.TRACKING, [FULL_DAY_EVENTS[5_000], RETRIED_EVENT]), 0
    )
    with moved_rows(spark) as row_counts:
        job.apply(make_df(spark, schemas.TRACKING, FULL_DAY_EVENTS), 1)
    assert (
        row_counts["written"] == len(FULL_DAY_EVENTS) - 1
        and job.result().count() == len(FULL_DAY_EVENTS) + 1
    )
    assert (
        row_counts["shuffled"] + row_counts["broadcast"]
        < 2 * len(FULL_DAY_EVENTS) + 200
    )


def test_ingest_reads_batch_once_for_output_and_quarantine(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        tracking=[*FULL_DAY_EVENTS, make_event("2024-01-01", create_time=None)],
    )
    job = IngestJob(spark, Location(), f"{tmp_path}/job")
    with moved_rows(spark) as row_counts:
        job.apply(read_table(spark, data_dir, "tracking"), 0)
    assert row_counts["read"] < len(FULL_DAY_EVENTS) + 200
    assert (
        job.result().count() == len(FULL_DAY_EVENTS)
        and job.quarantine.read().count() == 1
    )


def test_fact_refresh_processes_late_batch_incrementally(spark, tmp_path):
    store = open_fact_store(spark, str(tmp_path))
    jobs_df = make_df(spark, schemas.JOB, [])
    assert_late_batch_is_cheap(
        spark, lambda batch_df, _: refresh_fact(store, batch_df, jobs_df)
    )
    assert store.read().selectExpr("count(*)", "sum(clicks)").first() == (
        20_000,
        11_002,
    )


def test_event_upsert_processes_late_batch_incrementally(spark, tmp_path):
    store = open_event_store(spark, str(tmp_path))
    assert_late_batch_is_cheap(
        spark, lambda batch_df, _: upsert_events(store, batch_df)
    )
    assert store.read().selectExpr("count(*)", "sum(bid)").first() == (20_001, 20_002)


def test_initial_load_reads_and_writes_each_event_once(spark, tmp_path):
    batch_df = read_table(
        spark, write_data_dir(tmp_path, tracking=FULL_DAY_EVENTS), "tracking"
    )
    store = open_event_store(spark, f"{tmp_path}/events")
    with moved_rows(spark) as row_counts:
        upsert_events(store, batch_df)
    assert (
        row_counts["read"]
        == row_counts["written"]
        == store.read().count()
        == len(FULL_DAY_EVENTS)
    )


def test_upsert_skips_key_lookup_for_new_partitions(spark, tmp_path):
    store = open_event_store(spark, str(tmp_path))
    existing_event = make_event("2023-12-31")
    upsert_events(store, make_df(spark, schemas.TRACKING, [existing_event]))
    with moved_rows(spark) as row_counts:
        upsert_events(
            store, make_df(spark, schemas.TRACKING, [existing_event, *FULL_DAY_EVENTS])
        )
    assert (
        row_counts["shuffled"] + row_counts["broadcast"]
        < 2 * len(FULL_DAY_EVENTS) + 200
    )
    assert store.read().count() == len(FULL_DAY_EVENTS) + 1
