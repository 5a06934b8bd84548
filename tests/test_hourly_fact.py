from datetime import date

import pytest
from pyspark.sql.functions import lit

from clickledger import schemas
from clickledger.functions.funnel import FUNNEL_TYPES
from clickledger.operators.dimensions import get_job_owners
from clickledger.operators.events import KeyValidationReport
from clickledger.operators.hourly import (
    FACT_KEY,
    build_fact,
    build_fact_from_metric_tables,
    merge_metric_tables,
    build_metric_table,
)
from clickledger.plans.fact import (
    build_fact_from_sources,
    build_fact_with_company_files,
    hourly_fact,
)
from clickledger.sources.location import Location
from tests.builders import make_event, make_df
from tests.comparison import assert_same_table, collect_sorted_rows

NULL_FIELDS = dict.fromkeys(
    ("job_id", "publisher_id", "campaign_id", "group_id", "bid")
)
OTHER_JOB_FIELDS = {"job_id": 8, "publisher_id": 2, "campaign_id": 5, "group_id": 10}
EVENTS = [
    make_event("2022-07-08 09:00:00", bid=2.0, group_id=None),
    make_event("2022-07-08 09:30:00", bid=None, group_id=None),
    make_event("2022-07-08 09:59:59.999999", bid=1.0, group_id=0),
    make_event("2022-07-08 09:45:00", "conversion", bid=9.0, group_id=None),
    make_event("2022-07-08 10:00:00", bid=1.5, group_id=None, ts=None),
    make_event("2022-07-08 23:59:59", "qualified", **OTHER_JOB_FIELDS),
    make_event("2022-07-09 00:00:00", "unqualified", **OTHER_JOB_FIELDS),
    make_event("2022-07-08 09:10:00", **NULL_FIELDS),
    make_event("2022-07-08 09:20:00", "conversion", **NULL_FIELDS),
    *[
        make_event("2022-07-08 11:00:00", event_type)
        for event_type in ("view", "Click", None)
    ],
]
INVALID_EVENTS = [
    make_event("2022-07-08", create_time=None),
    make_event("2022-07-08", "view", create_time="junk"),
]


@pytest.fixture
def jobs(spark):
    return make_df(
        spark, schemas.JOB, [{"id": 7, "company_id": 33}, {"id": 8, "company_id": 40}]
    )


@pytest.fixture
def tracking(spark):
    return make_df(spark, schemas.TRACKING, EVENTS)


def test_fact_matches_hand_computed_rows(tracking, jobs):
    day, next_day = date(2022, 7, 8), date(2022, 7, 9)
    assert collect_sorted_rows(build_fact(tracking, get_job_owners(jobs))) == [
        (0, 0, 0, 0, day, 9, 0.0, 1, 0.0, 1, 0, 0, "Cassandra", None),
        (7, 1, 4, 0, day, 9, 3.0, 3, 1.0, 1, 0, 0, "Cassandra", 33),
        (7, 1, 4, 0, day, 10, 1.5, 1, 1.5, 0, 0, 0, "Cassandra", 33),
        (8, 2, 5, 10, day, 23, 0.0, 0, 0.0, 0, 1, 0, "Cassandra", 40),
        (8, 2, 5, 10, next_day, 0, 0.0, 0, 0.0, 0, 0, 1, "Cassandra", 40),
    ]


def test_counts_invalid_keys_for_all_event_types(spark, jobs):
    report = KeyValidationReport()
    tracking_with_invalid = make_df(spark, schemas.TRACKING, EVENTS + INVALID_EVENTS)
    fact = build_fact(tracking_with_invalid, get_job_owners(jobs), report=report)
    assert len(fact.collect()) == 5
    assert report.counts() == {"rows_read": 14, "invalid_rows": 2}


def test_empty_event_log_reports_zero_rows(spark, empty_dir):
    report = KeyValidationReport()
    assert hourly_fact(spark, empty_dir, report=report).collect() == []
    assert report.counts() == {"rows_read": 0, "invalid_rows": 0}


@pytest.mark.parametrize("bad_row", INVALID_EVENTS)
def test_strict_mode_fails_only_on_invalid_keys(spark, tracking, jobs, bad_row):
    assert len(build_fact(tracking, get_job_owners(jobs), strict=True).collect()) == 5
    tracking_with_invalid = make_df(spark, schemas.TRACKING, [*EVENTS, bad_row])
    with pytest.raises(Exception, match="not a version-1 UUID"):
        build_fact(tracking_with_invalid, get_job_owners(jobs), strict=True).collect()


def test_builds_fact_from_mixed_source_formats(spark, tracking, jobs, tmp_path):
    sources = Location(f"{tmp_path}/events", "orc"), Location(
        f"{tmp_path}/jobs", "json"
    )
    sources[0].append(tracking)
    sources[1].append(jobs)
    assert_same_table(
        build_fact_from_sources(spark, *sources),
        build_fact(tracking, get_job_owners(jobs)),
    )


@pytest.mark.parametrize(
    ("lines", "companies"),
    [
        # The malformed lines are synthetic test data.
        (["8,a", '8,"unclosed', "33,b"], {None, 8}),
        (['"7"', "0,,,"], {0, 7, None}),
        (["7.0,a", " 8,a", '"8,a', "id,name", ""], {None}),
    ],
)
def test_legacy_lookup_matches_job_ids_to_company_ids(
    tracking, tmp_path, lines, companies
):
    (tmp_path / "company.csv").write_text("\n".join(["id,name", *lines]))
    fact = collect_sorted_rows(
        build_fact_with_company_files(tracking, str(tmp_path)), "company_id"
    )
    assert len(fact) == 5 and {company for (company,) in fact} == companies


def test_merging_metric_tables_matches_full_outer_join(tracking):
    clicks = build_metric_table(tracking, "click")
    notes = build_metric_table(tracking, "qualified").select(
        *FACT_KEY, lit("late").alias("note")
    )
    joined = clicks.join(notes, list(FACT_KEY), "full")
    assert_same_table(merge_metric_tables([clicks, notes]), joined)
    with pytest.raises(ValueError, match="one table only"):
        merge_metric_tables([clicks, clicks])


def test_fact_from_metric_tables_matches_fact_from_events(tracking, jobs):
    tables = [build_metric_table(tracking, event_type) for event_type in FUNNEL_TYPES]
    job_owners = get_job_owners(jobs)
    assert_same_table(
        build_fact_from_metric_tables(tables, job_owners),
        build_fact(tracking, job_owners),
    )
