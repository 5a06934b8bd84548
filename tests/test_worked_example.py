"""Tests for reports and audits against a small dataset with hand-calculated expected results.

Job 7 of company 33 runs on publisher 1 on two Mondays. On the first, a duplicated click leads to a
conversion, whose qualification event is written half an hour late. On the second, the job's bid has
doubled, and a deleted job gets a click on an unknown publisher. All personal data is synthetic.
"""

import math
from datetime import date, datetime, timedelta

import pytest

from clickledger import schemas
from clickledger.catalog import discover_folder_jobs
from clickledger.functions.clock import utc
from clickledger.quality.attribution import likely_job_rows
from clickledger.reports.billing import fee_adjustments
from clickledger.reports.campaigns import detect_spend_anomalies
from clickledger.reports.placements import attribute_last_click
from clickledger.reports.publishers import build_hourly_series, parse_sharing_grants
from tests.builders import make_event, make_file_lines, make_df, write_data_dir
from tests.comparison import collect_sorted_rows
from tests.side_by_side import started_jobs

FIRST = date(2024, 1, 15)
SECOND = date(2024, 1, 22)
JANUARY = date(2024, 1, 1)
MORNING = datetime(2024, 1, 15, 9)
EVENING = datetime(2024, 1, 22, 20)


def offset_from_morning(**timedelta_kwargs):
    return MORNING + timedelta(**timedelta_kwargs)


CLICK = make_event(MORNING, bid=2.0)
CONVERSION = make_event(offset_from_morning(seconds=30), "conversion")
UNMATCHED_EVENT_FIELDS = {
    "job_id": 9,
    "publisher_id": 5,
    "group_id": None,
    "ts": utc("2024-01-22 19:59:50"),
}
LAST_CLICK = make_event("2024-01-22 20:00:00.5", bid=4.0, ts=utc(EVENING))
HOURLY_ROW_DEFAULTS = {"publisher_id": 1, "campaign_id": 4, "dates": FIRST}

TABLES = {
    "tracking": [
        CLICK,
        CLICK,
        CONVERSION,
        make_event(
            offset_from_morning(minutes=30),
            "qualified",
            ts=utc(offset_from_morning(minutes=62)),
        ),
        LAST_CLICK,
        make_event(EVENING, **UNMATCHED_EVENT_FIELDS),
    ],
    "job": [
        {"id": 7, "campaign_id": 4, "group_id": 2, "company_id": 33},
        {"id": 8, "campaign_id": 4, "company_id": 33},
    ],
    "job_group": [{"id": 2, "name": "Drivers", "budget_group": 6.0, "company_id": 33}],
    "company": [
        {"id": 33, "name": "Acme", "flat_rate": 10.0, "percentage_of_click": 50.0}
        | {"last_modified_date": utc("2024-01-01")}
    ],
    "company_csv": make_file_lines(
        "a.csv", "header", "33,,,,2024-01-20 00:00:00,1,Acme Ltd,,,,,,,,,10,25,"
    ),
    "master_publisher": [
        {
            "id": 1,
            "publisher_name": "Board",
            "time_zone": "(UTC+05:30) East",
            "min_bid": 1.5,
        }
        | {"max_bid": 3.0, "data_sharing": '[{"id": 33}]'},
        {"id": 2, "publisher_name": "Idle"},
    ],
    "job_application": [
        {
            "id": 1,
            "job_id": 7,
            "publisher_id": 1,
            "user_id": 100,
            "email": "A@example.com",
        }
        | {
            "created_date": utc(offset_from_morning(seconds=31)),
            "is_review": 1,
            "is_match": 1,
            "score": 0.8,
        },
        {
            "id": 2,
            "job_id": 7,
            "publisher_id": 2,
            "user_id": 100,
            "email": " a@example.com",
        }
        | {"created_date": utc(offset_from_morning(seconds=91)), "is_rejected": 1},
        {"id": 3, "job_id": 8, "publisher_id": 1, "user_id": 100},
        {"id": 4, "job_id": 7, "publisher_id": 1, "user_id": 101},
        {"id": 5, "job_id": 8, "publisher_id": 1, "user_id": 101},
    ],
    "chat_conversation": [
        {"id": 1, "name": "100&&101&& 100", "created_date": utc(MORNING)},
        {"id": 2, "name": "100&&x&&102", "created_date": utc(EVENING)},
    ],
    "user_client_assignee": [
        {
            "id": user_id,
            "user_id": user_id,
            "company_id": 33,
            "is_active": int(user_id < 3),
        }
        for user_id in (1, 2, 3)
    ],
    "warehouse_events": [
        {
            "id": 1,
            "job_id": 7,
            "group_id": 2,
            "hours": 9,
            "company_id": 33,
            "conversion": 1,
            **HOURLY_ROW_DEFAULTS,
        }
        | {"clicks": 2, "bid_set": 2.0, "spend_hour": 4.0},
        {"id": 2, "job_id": 8, "hours": 24, "company_id": 8, **HOURLY_ROW_DEFAULTS}
        | {"clicks": 1, "bid_set": 1.0, "spend_hour": 5.0},
    ],
}

KNOWN = (1, 3, 1, 1, 0, 8.0, 8 / 3)
UNKNOWN = (1, 1, 0, 0, 0, 1.0, 1.0)
MORNING_KEY = (7, 1, 4, 2, FIRST, 9)
EVENING_KEY = (7, 1, 4, 2, SECOND, 20)
STRAY_KEY = (9, 5, 4, 0, SECOND, 20)
OWNED = ("Cassandra", 33, "Board", "Drivers")

EXPECTED = {
    "daily_job_performance": [
        (7, FIRST, 33, 2, 1, 1, 0, 1, 4.0, 2.0, 0.5, 4.0),
        (7, SECOND, 33, 1, 0, 0, 0, 1, 4.0, 4.0, 0.0, None),
        (9, SECOND, None, 1, 0, 0, 0, 1, 1.0, 1.0, 0.0, None),
    ],
    "publisher_scorecard": [
        (1, "Board", 1, 3, 1, 1, 0, 8.0, 8 / 9, 8.0, 1.0, 1),
        (2, "Idle", 0, 0, 0, 0, 0, 0.0, 0.0, None, None, None),
        (5, None, 1, 1, 0, 0, 0, 1.0, 1 / 9, None, None, None),
    ],
    "company_campaign_rollup": [
        ("campaign", 0, 4, None, *UNKNOWN),
        ("campaign", 33, 4, None, *KNOWN),
        ("company", 0, None, None, *UNKNOWN),
        ("company", 33, None, None, *KNOWN),
        ("group", 0, 4, 0, *UNKNOWN),
        ("group", 33, 4, 2, *KNOWN),
        ("total", None, None, None, 2, 4, 1, 1, 0, 9.0, 2.25),
    ],
    "top_jobs_per_company": [
        (33, FIRST, 1, 7, 2, 4.0, 1.0),
        (33, SECOND, 1, 7, 1, 4.0, 1.0),
    ],
    "campaign_rolling_week": [
        (4, FIRST, 2, 1, 4.0, 0.0, None, 4.0),
        (4, SECOND, 2, 0, 5.0, 4.0, 1.25, None),
    ],
    "publisher_local_heatmap": [
        (1, 1, 14, True, 2, 1, 4.0, 2 / 3),
        (1, 1, 15, True, 0, 0, 0.0, 0.0),
        (1, 2, 1, True, 1, 0, 4.0, 1 / 3),
        (5, 1, 20, False, 1, 0, 1.0, 1.0),
    ],
    "job_launch_cohorts": [
        (FIRST, 0, 1, 1, 1.0, 2, 1, 4.0),
        (FIRST, 1, 1, 1, 1.0, 1, 0, 4.0),
        (SECOND, 0, 1, 1, 1.0, 1, 0, 1.0),
    ],
    "group_budget_pacing": [
        (2, FIRST, 4.0, 4.0, 6.0, 4 / 6, False),
        (2, SECOND, 4.0, 8.0, 6.0, 8 / 6, True),
    ],
    "company_monthly_billing": [(33, JANUARY, 2, 1, 6.0, 13.0, 19.0)],
    "fee_adjustments": [(33, JANUARY, 6.0, True, 3.0, 2.0, -1.0)],
    "bid_change_history": [
        (7, 1, MORNING, MORNING, 2.0, None, 2),
        (7, 1, EVENING, EVENING, 4.0, 2.0, 1),
        (9, 5, EVENING, EVENING, 1.0, None, 1),
    ],
    "conversion_last_click": [
        (
            7,
            1,
            CONVERSION["create_time"],
            offset_from_morning(seconds=30),
            CLICK["create_time"],
            2.0,
            30,
        )
    ],
    "application_funnel": [
        (0, 5, 0, 0, 0, 0, 0, None, 1.0, None),
        (33, 1, 4, 1, 1, 0, 0, 0.8, 8.0, 8.0),
        (33, 2, 1, 0, 0, 0, 1, None, 0.0, None),
    ],
    "repeat_applications": [(2, 7, 1, 2, 60, True)],
    "related_jobs": [(7, 1, 8, 2, 1.0), (8, 1, 7, 2, 1.0)],
    "conversation_contacts": [
        (100, 2, 2, EVENING, 3),
        (101, 1, 1, MORNING, 2),
        (102, 1, 1, EVENING, 0),
    ],
    "assignee_portfolio": [(1, 1, 2, 3, 8.0, 4.0), (2, 1, 2, 3, 8.0, 4.0)],
    "publisher_data_sharing": [(1, 33, "Acme", 3, 1, 1, 0, 8.0)],
    "reconcile_warehouse": [
        (*MORNING_KEY, 2, 2, 1, 1, 4.0, 4.0, "equal"),
        (8, 1, 4, 0, FIRST, 24, None, 1, None, 0, None, 5.0, "extra"),
    ],
    "check_warehouse_events": [
        (2, "bad_time"),
        (2, "spend_mismatch"),
        (2, "wrong_company"),
    ],
    "dangling_references": [("tracking.job_id", 9, 1), ("tracking.publisher_id", 5, 1)],
    "attribution_gaps": [
        (FIRST, 1, 4, 0, 0, 0, 0, 0.0),
        (SECOND, 1, 1, 0, 0, 0, 0, 0.0),
        (SECOND, 5, 1, 0, 1, 0, 0, 1.0),
    ],
    "scheduled_run_log": [
        (MORNING, 2, 0, 1, 0, 1, MORNING),
        (
            offset_from_morning(minutes=5),
            1,
            0,
            1,
            1,
            1,
            offset_from_morning(seconds=30),
        ),
        (
            offset_from_morning(minutes=65),
            1,
            0,
            1,
            1,
            1,
            offset_from_morning(minutes=62),
        ),
        (EVENING, 2, 0, 2, 0, 1, EVENING),
    ],
    "ingest_lag_percentiles": [
        (FIRST, 4, 0, 0, 1920, 1920, 1920),
        (SECOND, 2, 1, -10, 0, 0, 0),
    ],
    "late_event_loss": [
        (1, 0, 5, 1, 0.0, 0.2),
        *[(1, delay, 5, 0, 0.0, 0.0) for delay in (5, 60, 360, 1440)],
        *[(5, delay, 1, 0, 0.0, 0.0) for delay in (0, 5, 60, 360, 1440)],
    ],
    "publisher_outages": [(1, offset_from_morning(minutes=30), EVENING, 642_600, 0)],
    "applications_vs_conversions": [(7, 1, FIRST, 1, 1, 0), (7, 2, FIRST, 0, 1, -1)],
    "bid_limit_violations": [(1, 7, 3, 0, 1, 1.0)],
    "duplicate_traffic": [
        (FIRST, 1, 4, 1, 1, 0, 4.0, 2.0),
        (SECOND, 1, 1, 0, 0, 0, 4.0, 4.0),
        (SECOND, 5, 1, 0, 0, 0, 1.0, 1.0),
    ],
    "infer_missing_jobs": [(9, 4, None, 33, 1, 1.0, 1.0)],
    "hourly_clicks": [
        (*MORNING_KEY, 4.0, 2, 2.0),
        (*EVENING_KEY, 4.0, 1, 4.0),
        (*STRAY_KEY, 1.0, 1, 1.0),
    ],
    "hourly_conversions": [(*MORNING_KEY, 1)],
    "hourly_qualified": [(*MORNING_KEY, 1)],
    "hourly_unqualified": [],
    "newest_event": [(LAST_CLICK["create_time"], EVENING)],
    "distinct_publishers": [(1,), (2,)],
    "company_lookup": [(33, 33)],
    "build_star_schema": [
        (*MORNING_KEY, 4.0, 2, 2.0, 1, 1, 0, *OWNED, "Acme", datetime(2024, 1, 1)),
        (*EVENING_KEY, 4.0, 1, 4.0, 0, 0, 0, *OWNED, "Acme Ltd", datetime(2024, 1, 20)),
        (
            *STRAY_KEY,
            1.0,
            1,
            1.0,
            0,
            0,
            0,
            "Cassandra",
            0,
            "Unknown",
            "Unknown",
            "Unknown",
            None,
        ),
    ],
}


@pytest.fixture(scope="module")
def story_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("story"), **TABLES)


@pytest.fixture(scope="module")
def runs(spark, request):
    with started_jobs(spark, request, discover_folder_jobs()) as futures:
        yield futures


@pytest.mark.parametrize("folder", ["story_dir"])
@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(runs, name, folder):
    assert collect_sorted_rows(runs[name, folder].result()) == EXPECTED[name]


def test_company_without_billing_statement_is_marked_as_not_billed(spark, tmp_path):
    adjustments_df = fee_adjustments(
        spark, write_data_dir(tmp_path, **{**TABLES, "company": []})
    )
    assert collect_sorted_rows(adjustments_df) == [
        (33, JANUARY, 6.0, False, 0.0, 1.0, 1.0)
    ]


def test_spend_anomaly_uses_two_week_baseline_including_zero_spend_days(spark):
    clicks = [
        make_event(offset_from_morning(days=day), bid=2.0 if day < 14 else 20.0)
        for day in range(0, 15, 2)
    ]
    ((campaign_id, day, *metrics),) = collect_sorted_rows(
        detect_spend_anomalies(make_df(spark, schemas.TRACKING, clicks))
    )
    stddev = math.sqrt(14 / 13)
    assert (campaign_id, day) == (4, date(2024, 1, 29))
    assert metrics == pytest.approx([20.0, 1.0, stddev, 19 / stddev])


def test_hourly_series_forward_fills_bid_and_counts_clicks_over_rolling_24_hours(spark):
    series_df = build_hourly_series(
        make_df(
            spark,
            schemas.TRACKING,
            [CLICK, make_event(offset_from_morning(hours=25), bid=3.0)],
        )
    )
    gap_rows = [
        (1, offset_from_morning(hours=n), 0, 0, 0.0, 2.0, int(n < 24))
        for n in range(1, 25)
    ]
    boundary_rows = (1, MORNING, 1, 0, 2.0, 2.0, 1), (
        1,
        offset_from_morning(hours=25),
        1,
        0,
        3.0,
        3.0,
        1,
    )
    assert collect_sorted_rows(series_df) == [
        boundary_rows[0],
        *gap_rows,
        boundary_rows[1],
    ]


def test_last_click_attribution_window_is_24_hours_inclusive(spark):
    conversions = [
        make_event(offset_from_morning(seconds=n), "conversion")
        for n in (-1, 0, 86_400, 86_401)
    ]
    attributed_df = attribute_last_click(
        make_df(spark, schemas.TRACKING, [CLICK, *conversions])
    )
    delays = [
        delay
        for _, delay in collect_sorted_rows(
            attributed_df, "conversion_time", "delay_seconds"
        )
    ]
    assert delays == [None, 0, 86_400, None]


def test_sharing_grants_require_valid_json_array_and_ignore_company_names(spark):
    # The malformed JSON strings are synthetic test data.
    valid_payloads = [
        '[{"id":1,"companyName":"A","companyName":"B"}]',
        ' [7, "x", [{"id":2}], {"id":1}] ',
    ]
    ignored_payloads = [
        '[{"id":1}],"end"',
        '[{"id":1}],"end"]',
        '[{"id":1}',
        "[{'id':1}]",
        '{"id":1}',
        "[]",
        None,
    ]
    ignored_payloads += [
        '[{"id":"1"},{"id":1.5},{"id":[1]}]',
        '["{\\"id\\":1}"]',
        '"[{\\"id\\":1}]"',
    ]
    rows = [
        {"id": n, "data_sharing": payload}
        for n, payload in enumerate(valid_payloads + ignored_payloads)
    ]
    assert collect_sorted_rows(
        parse_sharing_grants(make_df(spark, schemas.MASTER_PUBLISHER, rows))
    ) == [(0, 1), (1, 1)]


def test_job_inference_ignores_missing_ids_and_leaves_ambiguous_company_null(spark):
    missing_ids = {"campaign_id": None, "group_id": 0}
    events = [make_event(MORNING, job_id=job_id, **missing_ids) for job_id in (1, 1, 3)]
    events += [
        make_event(MORNING, job_id=job_id, campaign_id=10 * job_id, group_id=None)
        for job_id in (1, 2)
    ]
    campaign_and_company_by_job = {7: (10, 33), 8: (20, 33), 9: (20, 34)}
    jobs = [
        {"id": job_id, "campaign_id": campaign_id, "company_id": company_id}
        for job_id, (campaign_id, company_id) in campaign_and_company_by_job.items()
    ]
    tables = make_df(spark, schemas.TRACKING, events), make_df(spark, schemas.JOB, jobs)
    assert collect_sorted_rows(
        likely_job_rows(*tables, make_df(spark, schemas.JOB_GROUP, []))
    ) == [
        (1, 10, None, 33, 3, 1.0, 3.0),
        (2, 20, None, None, 1, 1.0, 1.0),
        (3, None, None, None, 1, None, 1.0),
    ]
