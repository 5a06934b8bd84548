import uuid
from datetime import date

import pytest

from clickledger import schemas
from clickledger.functions import clock
from clickledger.functions.clock import utc
from clickledger.operators.dimensions import get_job_owners
from clickledger.operators.hourly import build_fact
from clickledger.plans.refresh import open_fact_store, refresh_fact
from clickledger.sources.location import Location
from tests.builders import make_event, make_df
from tests.comparison import assert_same_table
from tests.failures import overtaken_by, stopping_before_commit_to

CURSOR_TIMESTAMP = "2024-01-02 09:00:00"
INITIAL_EVENTS = [
    make_event("2024-01-01 09:00:00"),
    make_event(CURSOR_TIMESTAMP, bid=2.0),
]


def refresh(store, events):
    tracking_df = make_df(store.spark, schemas.TRACKING, events)
    return refresh_fact(store, tracking_df, make_df(store.spark, schemas.JOB, []))


def assert_fact_matches_events(store, events):
    tracking_df = make_df(store.spark, schemas.TRACKING, events)
    jobs_df = make_df(store.spark, schemas.JOB, [])
    assert_same_table(store.read(), build_fact(tracking_df, get_job_owners(jobs_df)))


@pytest.fixture
def store(spark, tmp_path):
    refresh(open_fact_store(spark, str(tmp_path)), INITIAL_EVENTS)
    return open_fact_store(spark, str(tmp_path))


def test_late_event_rewrites_only_its_date_partition(store):
    unaffected_files = store.read([date(2024, 1, 2)]).inputFiles()
    events = [
        *INITIAL_EVENTS,
        make_event("2024-01-01 09:30:00", bid=4.0, ts=utc("2024-01-05")),
    ]
    assert refresh(store, events) == {date(2024, 1, 1)}
    assert store.read([date(2024, 1, 2)]).inputFiles() == unaffected_files
    assert utc(store.mark("cursor")) == utc("2024-01-05")
    assert_fact_matches_events(store, events)


def test_late_events_in_cursor_second_are_counted_once(store):
    events = list(INITIAL_EVENTS)
    same_second_events = [
        INITIAL_EVENTS[1],
        make_event(f"{CURSOR_TIMESTAMP}.7"),
        make_event(f"{CURSOR_TIMESTAMP}.2"),
    ]
    for new_event in [*same_second_events, make_event("2024-01-03")]:
        events.append(new_event)
        refresh(store, events)
        assert_fact_matches_events(store, events)


def test_late_event_is_counted_after_same_second_event_is_removed_from_log(store):
    new_events = [make_event(CURSOR_TIMESTAMP, bid=3.0), make_event("2024-01-03")]
    refresh(store, new_events)
    assert_fact_matches_events(store, [*INITIAL_EVENTS, *new_events])


def test_refresh_without_new_events_rewrites_no_files(store):
    files = store.read().inputFiles()
    assert refresh(store, INITIAL_EVENTS) == set()
    assert store.read().inputFiles() == files


def test_retry_after_failure_before_cursor_commit_does_not_double_count(store):
    events = [*INITIAL_EVENTS, make_event("2024-01-02 09:05:00")]
    with stopping_before_commit_to(store.path):
        refresh(store, events)
    assert utc(store.mark("cursor")) == utc(CURSOR_TIMESTAMP)
    refresh(store, events)
    assert_fact_matches_events(store, events)


def test_event_appended_during_refresh_is_counted_once(spark, tmp_path, monkeypatch):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    event_log = Location.jdbc(url, "tracking", pushDownPredicate="false")
    event_log.append(make_df(spark, schemas.TRACKING, INITIAL_EVENTS))
    new_event = make_event("2024-01-02 09:00:05")
    original_from_micros = clock.from_micros

    def append_event_after_cursor_selection(micros):
        event_log.append(make_df(spark, schemas.TRACKING, [new_event]))
        monkeypatch.undo()
        return original_from_micros(micros)

    monkeypatch.setattr(clock, "from_micros", append_event_after_cursor_selection)
    store = open_fact_store(spark, str(tmp_path))
    for _ in range(2):
        refresh_fact(
            store,
            event_log.read(spark, schemas.TRACKING),
            make_df(spark, schemas.JOB, []),
        )
    assert_fact_matches_events(store, [*INITIAL_EVENTS, new_event])


def test_slower_concurrent_refresh_fails_with_commit_conflict(store):
    events = [*INITIAL_EVENTS, make_event("2024-01-02 09:05:00")]
    with overtaken_by(lambda: refresh(store, events), clock, "from_micros"):
        with pytest.raises(FileExistsError):
            refresh(store, events)
    assert_fact_matches_events(store, events)
