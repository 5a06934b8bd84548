"""Test the streaming jobs with late data, restarts and failures injected before each commit."""

import os
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from clickledger import schemas
from clickledger.functions.clock import utc
from clickledger.sources import stored_table
from clickledger.sources.location import Location
from clickledger.streaming.budget_alerts import BudgetAlertJob
from clickledger.streaming.click_bursts import ClickBurstJob
from clickledger.streaming.closed_hours import ClosedHoursJob
from clickledger.streaming.hourly_fact import HourlyFactJob
from clickledger.streaming.ingest import IngestJob
from clickledger.streaming.last_hour import LastHourJob
from clickledger.streaming.staged_files import StagedFileJob
from clickledger.streaming.unexplained_conversions import UnattributedConversionJob
from tests.builders import FACT_HEADER, make_event, make_df
from tests.comparison import assert_same_table, collect_sorted_rows
from tests.failures import stopping_before_commit_to


@pytest.fixture
def new_job(spark, tmp_path):
    def make_job(job_class, dimension_schema=None, dimension_rows=()):
        dimensions = [Location(f"{tmp_path}/dimension")] if dimension_schema else []
        for dimension in dimensions:
            dimension.append(make_df(spark, dimension_schema, dimension_rows))
        return job_class(
            spark, Location(f"{tmp_path}/landing"), f"{tmp_path}/job", *dimensions
        )

    return make_job


def append_events(job, *events):
    job.source.append(make_df(job.spark, schemas.TRACKING, events).coalesce(1))


def append_and_process_events(job, *events):
    append_events(job, *events)
    job.catch_up()


def catch_up_with_failures(job):
    """Fail the next batch before each table's commit in turn to force replays, then complete it."""
    for table, _ in job.updates():
        with stopping_before_commit_to(table.path):
            job.catch_up()
    job.catch_up()


def test_late_events_update_their_hour_and_replay_is_idempotent(new_job):
    job = new_job(HourlyFactJob, schemas.JOB, [{"id": 7, "company_id": 33}])
    append_and_process_events(
        job,
        make_event("2024-01-01 09:00:00", bid=2.0),
        make_event("2024-03-01 10:00:00"),
    )
    march_files = job.fact.read([date(2024, 3, 1)]).inputFiles()
    append_events(
        job,
        make_event("2024-01-01 09:30:00", bid=None),
        make_event("2024-01-01 09:40:00"),
    )
    catch_up_with_failures(job)
    # Delete the completed batch's entry from the checkpoint commit log so that Spark replays it.
    for commit_file in Path(job.folder, "progress", "commits").glob("*1*"):
        commit_file.unlink()
    job.catch_up()
    fact_rows = collect_sorted_rows(
        job.result(), "Hour", "clicks", "spend_hour", "bid_set", "company_id"
    )
    assert fact_rows == [(9, 3, 3.0, 1.0, 33), (10, 1, 1.0, 1.0, 33)]
    assert job.fact.read([date(2024, 3, 1)]).inputFiles() == march_files


def test_lost_checkpoint_fails_job_instead_of_skipping_batches(new_job):
    job = new_job(LastHourJob)
    job.windows.append(job.result(), {"batch": 5})
    append_events(job, make_event("2024-01-01"))
    with pytest.raises(Exception, match="ahead of the stream"):
        job.catch_up()


def test_running_job_processes_new_files_on_each_trigger(new_job):
    job = new_job(LastHourJob)
    append_events(job, make_event("2024-01-01 00:04:59", bid=2.0))
    query = job.start(interval="100 milliseconds")
    try:
        query.processAllAvailable()
        append_events(job, make_event("2024-01-01 00:05:00", "conversion"))
        query.processAllAvailable()
    finally:
        query.stop()
    window_starts = [
        datetime(2023, 12, 31, 23, 5) + timedelta(minutes=5 * n) for n in range(13)
    ]
    expected = [
        (start, int(n < 12), int(n > 0)) for n, start in enumerate(window_starts)
    ]
    assert (
        collect_sorted_rows(job.result(), "window_start", "clicks", "conversion")
        == expected
    )


def test_ingest_deduplicates_arbitrarily_late_retries_and_quarantines_invalid_keys(
    new_job,
):
    job = new_job(IngestJob)
    original = make_event("2024-01-01", bid=float("nan"), group_id=None)
    append_and_process_events(
        job,
        original,
        original,
        make_event("2024-06-01", None),
        make_event("2024-01-01", create_time="junk"),
    )
    retry = {
        **original,
        "create_time": original["create_time"].upper(),
        "ts": utc("2024-07-01"),
    }
    append_events(
        job, retry, {**retry, "bid": 2.0}, make_event("2024-01-01", create_time=None)
    )
    catch_up_with_failures(job)
    assert collect_sorted_rows(job.result(), "event_date") == [
        (date(2024, 1, 1),)
    ] * 2 + [(date(2024, 6, 1),)]
    assert collect_sorted_rows(job.quarantine.read(), "create_time") == [
        (None,),
        ("junk",),
    ]


def test_ingest_quarantines_invalid_rows_unmodified(spark, new_job):
    job = new_job(IngestJob)
    valid_event = make_event("2024-01-01 09:00:00", ts=None)
    # The malformed keys are synthetic test data.
    invalid_keys = [None, "", "JUNK", "JUNK", f"{valid_event['create_time'].upper()} "]
    invalid_events = [
        {},
        *[make_event("2024-02-01", create_time=key) for key in invalid_keys],
    ]
    append_and_process_events(job, *invalid_events)
    append_and_process_events(
        job, *invalid_events, valid_event, {**valid_event, "ts": utc("2024-03-01")}
    )
    assert_same_table(
        job.quarantine.read(), make_df(spark, schemas.TRACKING, invalid_events * 2)
    )
    stored_rows = collect_sorted_rows(job.result(), "create_time", "event_time")
    assert stored_rows == [(valid_event["create_time"], datetime(2024, 1, 1, 9))]


def test_staged_files_are_loaded_exactly_once(new_job):
    job = new_job(StagedFileJob)
    landing_dir = Path(job.source.path)
    landing_dir.mkdir()
    # The truncated line is synthetic test data.
    valid_line = '9.0,1.0,2.0,0.0,2024-01-02,3,1.5,3,0.5,1,0,0,Cassandra,""'
    truncated_line = "9.0,1"
    lines = [FACT_HEADER, valid_line, valid_line, truncated_line]
    (landing_dir / "a.csv").write_text("\n".join(lines))
    job.catch_up()
    (landing_dir / "b.csv").write_text("\n".join(lines))
    # Simulate a file restored from an archive, which keeps its old modification time.
    os.utime(landing_dir / "b.csv", (0, 0))
    catch_up_with_failures(job)
    assert collect_sorted_rows(job.result()) == [
        (date(2024, 1, 2), 1, 4, 2, 6.0, 12, 4, 0, 0)
    ]
    assert (
        collect_sorted_rows(job.warehouse.read(), "file_name")
        == [("a.csv",)] * 2 + [("b.csv",)] * 2
    )
    assert collect_sorted_rows(job.quarantine.read()) == [
        ("a.csv", 4, "9.0,1"),
        ("b.csv", 4, "9.0,1"),
    ]


def test_hours_are_published_once_after_watermark_passes(new_job):
    job = new_job(ClosedHoursJob)
    one_hour_early = make_event("2024-01-01 11:59:59", ts=utc("2024-01-01 10:59:59"))
    append_and_process_events(
        job,
        make_event("2024-01-01 08:30:00"),
        make_event("2024-01-01 09:30:00"),
        one_hour_early,
    )
    assert collect_sorted_rows(job.result(), "Hour", "clicks") == [(8, 1)]
    initial_files = set(job.result().inputFiles())

    one_hour_late = make_event("2024-01-01 09:59:59", ts=utc("2024-01-01 10:59:59"))
    too_late = make_event("2024-01-01 09:59:59", ts=utc("2024-01-01 11:00:00"))
    missing_ts = make_event("2024-01-01 09:00:00", ts=None)
    append_and_process_events(
        job, one_hour_late, too_late, missing_ts, make_event("2024-01-01 12:10:00")
    )
    assert collect_sorted_rows(job.result(), "Hour", "clicks") == [(8, 1), (9, 2)]
    job.finish()
    assert collect_sorted_rows(job.result(), "Hour", "clicks") == [
        (8, 1),
        (9, 2),
        (11, 1),
        (12, 1),
    ]
    assert initial_files <= set(job.result().inputFiles())
    assert job.diverted().count() == 2


def test_early_and_out_of_order_events_are_published_or_diverted(new_job):
    job = new_job(ClosedHoursJob)
    append_and_process_events(
        job,
        make_event("1582-10-15 00:00:00"),
        make_event("1969-12-31 23:30:00"),
        make_event("2024-01-01 12:00"),
    )
    append_events(
        job,
        make_event("2024-01-01 09:59:59"),
        make_event("2024-01-01 10:00"),
        make_event("2024-01-01 14:00"),
    )
    catch_up_with_failures(job)
    with stopping_before_commit_to(f"{job.folder}/open_hours"):
        job.finish()
    append_events(job, make_event("2024-01-01 14:01"))
    job.finish()
    assert collect_sorted_rows(job.result(), "Hour", "clicks") == [
        (hour, 1) for hour in (0, 10, 12, 14, 23)
    ]
    diverted_timestamps = [datetime(2024, 1, 1, 9, 59, 59), datetime(2024, 1, 1, 14, 1)]
    assert collect_sorted_rows(job.diverted(), "ts") == list(zip(diverted_timestamps))


def test_budget_alert_is_emitted_once_in_batch_that_reaches_threshold(new_job):
    job = new_job(BudgetAlertJob, schemas.JOB_GROUP, [{"id": 2, "budget_group": 1.0}])
    append_and_process_events(
        job, make_event("2024-01-01", bid=0.7), make_event("2024-01-02", bid=-0.6)
    )
    assert collect_sorted_rows(job.result()) == [(2, 50, datetime(2024, 1, 1), 0.7)]
    offsetting_events = [
        make_event("2024-01-04", bid=5.0),
        make_event("2024-01-04", bid=-5.0),
    ]
    append_events(job, make_event("2024-01-03", bid=0.7), *offsetting_events)
    catch_up_with_failures(job)
    alerts = collect_sorted_rows(job.result(), "threshold_percent", "reached_at")
    assert alerts == [(50, datetime(2024, 1, 1)), (80, datetime(2024, 1, 3))]


def test_late_click_retracts_unattributed_conversions_across_midnight(new_job):
    job = new_job(UnattributedConversionJob)
    times = ["2024-01-01 23:49:59", "2024-01-01 23:50:00"]
    times += ["2024-01-02 00:20:00", "2024-01-02 00:20:01"]
    conversions = [make_event(time, "conversion") for time in times]
    append_and_process_events(job, *conversions, make_event(times[0], publisher_id=2))
    assert job.result().count() == 4
    append_events(job, make_event(times[1]))
    catch_up_with_failures(job)
    append_and_process_events(job, *conversions)
    expected = [(datetime.fromisoformat(times[n]),) for n in (0, 3)]
    assert collect_sorted_rows(job.result(), "conversion_time") == expected


def test_late_click_merges_two_sessions_across_midnight(new_job):
    job = new_job(ClickBurstJob)
    start = datetime(2024, 1, 1, 23, 55)
    clicks = [make_event(start + timedelta(seconds=10 * n)) for n in range(40)]
    append_and_process_events(
        job, *clicks[:25], *clicks[26:], make_event(start - timedelta(seconds=11))
    )
    assert collect_sorted_rows(job.result(), "first_click", "clicks") == [(start, 25)]
    append_events(job, clicks[25])
    catch_up_with_failures(job)
    assert collect_sorted_rows(job.result()) == [
        (7, 1, start, start + timedelta(seconds=390), 40, 40.0)
    ]


@pytest.mark.parametrize("compaction", ["never", "by a write", "during a stop"])
def test_bursts_stay_consistent_with_sessions_despite_invalid_clicks_and_compaction(
    new_job, monkeypatch, compaction
):
    if compaction == "by a write":
        monkeypatch.setattr(stored_table, "MAX_FOLDERS", 1)
    job = new_job(ClickBurstJob)
    start = datetime(2024, 1, 1, 9)
    earlier, later, much_later = (start + timedelta(seconds=n) for n in (-10, 30, 600))
    # The malformed key is synthetic test data.
    invalid_overrides = [
        {"job_id": None},
        {"publisher_id": 0},
        {"create_time": None},
        {"create_time": "junk"},
    ]
    invalid_events = [
        make_event(start, **overrides) for overrides in invalid_overrides
    ] * 20
    append_and_process_events(
        job,
        *[make_event(start), make_event(later), make_event(much_later)] * 20,
        *invalid_events,
    )
    append_events(job, make_event(earlier, bid=None))
    if compaction == "during a stop":
        with stopping_before_commit_to(job.bursts.path):
            job.catch_up()
        job.runs.compact()
    job.catch_up()
    append_and_process_events(job, *invalid_events)
    append_and_process_events(job, make_event(start, bid=float("nan")))
    assert collect_sorted_rows(job.result()) == [
        (7, 1, earlier, start, 22, 20.0),
        (7, 1, later, later, 20, 20.0),
        (7, 1, much_later, much_later, 20, 20.0),
    ]
