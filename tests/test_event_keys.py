import re
import uuid
from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from clickledger import schemas
from clickledger.functions import clock
from clickledger.operators.event_times import with_event_time, with_time_from_lookup
from clickledger.plans.generation import generate_application_keys, assign_time_uuid
from clickledger.sources.location import read_table
from tests.builders import UUID_EPOCH, make_event, make_df, make_time_uuid
from tests.comparison import collect_sorted_rows

UUID_V1_PATTERN = re.compile(
    r"[0-9a-f]{8}-[0-9a-f]{4}-1[0-9a-f]{3}-[0-9a-f]{4}-[0-9a-f]{12}", re.I | re.A
)


def decode_event_keys(spark, keys):
    tracking = make_df(spark, schemas.TRACKING, [{"create_time": key} for key in keys])
    return dict(
        collect_sorted_rows(with_event_time(tracking), "create_time", "ts_text")
    )


def test_decodes_known_keys(spark):
    expected = {
        "C232AB00-9414-11EC-B3C8-9F6BDECED846": "2022-02-22 19:22:22",
        "13814000-1dd2-11b2-8000-000000000001": "1970-01-01 00:00:00",
        "13813fff-1dd2-11b2-8000-000000000001": "1969-12-31 23:59:59",
        "1351bfff-ff1a-11ec-8000-000000000001": "2022-07-08 23:59:59",
        "1351c000-ff1a-11ec-0000-000000000001": "2022-07-09 00:00:00",
        "00000000-0000-1000-8000-000000000001": "1582-10-15 00:00:00",
        "ffffffff-ffff-1fff-ffff-ffffffffffff": "5236-03-31 21:21:00",
        "00000000-0000-4000-8000-000000000001": None,
        "junk": None,
        None: None,
    }
    assert decode_event_keys(spark, expected) == expected


@st.composite
def nearly_valid_keys(draw):
    key = str(draw(st.uuids(version=1)))
    start = draw(st.integers(0, 36))
    replacement = draw(st.text("0aF1gG- \né１", max_size=2))
    return key[:start] + replacement + key[start + draw(st.integers(0, 3)) :]


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(nearly_valid_keys(), min_size=60, max_size=80))
def test_decoding_matches_standard_library(spark, keys):
    def decode_with_stdlib(key):
        if not UUID_V1_PATTERN.fullmatch(key):
            return None
        timestamp = UUID_EPOCH + timedelta(seconds=uuid.UUID(key).time // 10_000_000)
        return f"{timestamp:%Y-%m-%d %H:%M:%S}"

    assert decode_event_keys(spark, keys) == {
        key: decode_with_stdlib(key) for key in keys
    }


def test_time_lookup_join_does_not_fan_out_duplicate_events(spark):
    rows = [
        make_event("2024-01-01", create_time=key) for key in ("a", "a", "a", "A", None)
    ]
    time_lookup = make_df(
        spark, schemas.TRACKING, [{"create_time": "a", "ts": clock.utc("2001-02-03")}]
    )
    joined = with_time_from_lookup(make_df(spark, schemas.TRACKING, rows), time_lookup)
    assert (
        collect_sorted_rows(joined, "create_time", "ts")
        == [("a", datetime(2001, 2, 3))] * 3
    )


def test_assigned_keys_encode_timestamp_and_are_unique_and_deterministic(
    spark, awkward_dir
):
    created_by_id = dict(
        collect_sorted_rows(
            read_table(spark, awkward_dir, "job_application"), "id", "created_date"
        )
    )
    rows = collect_sorted_rows(assign_time_uuid(spark, awkward_dir))
    assert [row[0] for row in rows] == sorted(created_by_id)
    for application_id, key, time_fields, write_time in rows:
        assert write_time == datetime(2024, 3, 11)
        if created_by_id[application_id] is None:
            assert key is None and time_fields is None
        else:
            assert key == str(uuid.UUID(key)) and uuid.UUID(key).version == 1
            assert (
                time_fields
                == key[:18]
                == make_time_uuid(created_by_id[application_id])[:18]
            )
    keys = [row[1] for row in rows if row[1]]
    assert len(set(keys)) == len(keys)
    assert collect_sorted_rows(assign_time_uuid(spark, awkward_dir)) == rows


def test_out_of_range_timestamps_yield_null_keys_and_write_time_defaults_to_now(spark):
    timestamps = [
        "1582-10-14 23:59:59.999999",
        "1582-10-15",
        "5236-03-31 21:21:00",
        "5236-04-01",
    ]
    rows = [
        {"id": n, "created_date": clock.utc(timestamp)}
        for n, timestamp in enumerate(timestamps)
    ]
    start_time = clock.current_second()
    keyed_rows = collect_sorted_rows(
        generate_application_keys(make_df(spark, schemas.JOB_APPLICATION, rows))
    )
    assert [row[1] is not None for row in keyed_rows] == [False, True, True, False]
    assert start_time <= clock.utc(keyed_rows[0][3]) <= clock.current_second()
