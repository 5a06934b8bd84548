import bisect
import itertools
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr, lit

from clickledger import schemas
from clickledger.sketches.active_jobs import (
    approx_active_jobs,
    build_daily_sketches,
    estimate_jobs_per_period,
)
from clickledger.sketches.applicant_overlap import (
    approx_applicant_overlap,
    estimate_publisher_overlaps,
)
from clickledger.sketches.bid_quantiles import approx_bid_quantiles
from clickledger.sketches.heavy_placements import (
    approx_heavy_placements,
    estimate_top_placements,
)
from clickledger.sources.location import read_table
from clickledger.statements import load_statements
from tests.builders import make_time_uuid
from tests.comparison import collect_sorted_rows, run_sql


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def events(data_dir):
    return run_sql(load_statements()["funnel_events"], data_dir).to_pylist()


def make_clicks_df(spark, count, job_id_expr):
    """Build clicks for one publisher, with ``job_id_expr`` as SQL over the row number ``id``."""
    overrides = {
        "create_time": lit(make_time_uuid("2024-01-03")),
        "custom_track": lit("click"),
        "job_id": expr(job_id_expr),
    }
    columns = [
        overrides.get(c.name, lit(None)).cast(c.dataType).alias(c.name)
        for c in schemas.TRACKING
    ]
    return spark.range(count).select(*columns)


def test_active_job_estimates_are_within_tolerance_at_every_grain(
    spark, data_dir, events
):
    first_date_by_publisher = {}
    jobs_by_period = defaultdict(list)
    for e in sorted(events, key=lambda e: e["event_date"]):
        if e["job_id"]:
            start = first_date_by_publisher.setdefault(
                e["publisher_id"], e["event_date"]
            )
            for period in (
                ("day", e["event_date"]),
                ("week", e["week_start"]),
                ("all", start),
            ):
                jobs_by_period[e["publisher_id"], *period].append(e["job_id"])
    rows = collect_sorted_rows(approx_active_jobs(spark, data_dir))
    assert [row[:3] for row in rows] == sorted(jobs_by_period)
    for *key, count, estimate in rows:
        job_ids = jobs_by_period[tuple(key)]
        assert count == len(job_ids) and estimate == pytest.approx(
            len(set(job_ids)), rel=0.03
        )


def test_daily_sketch_size_is_bounded_at_high_cardinality(spark):
    sketches_df = build_daily_sketches(make_clicks_df(spark, 1_000_000, "id + 1"))
    assert len(sketches_df.first().jobs) < 17_000
    assert estimate_jobs_per_period(sketches_df).first().active_jobs == pytest.approx(
        1_000_000, rel=0.03
    )


def test_bid_quantiles_are_observed_bids_within_rank_tolerance(spark, data_dir, events):
    weekly_bids = defaultdict(list)
    for e in sorted(events, key=lambda e: e["bid"]):
        if e["is_click"] and 0 < e["bid"] < float("inf"):
            weekly_bids[e["publisher_id"], e["week_start"]].append(e["bid"])
    rows = collect_sorted_rows(approx_bid_quantiles(spark, data_dir))
    assert [row[:3] for row in rows] == [
        (*key, p) for key in sorted(weekly_bids) for p in (10, 50, 90, 99)
    ]
    for publisher, week, percentile, count, bid in rows:
        bids = weekly_bids[publisher, week]
        assert count == len(bids) and bid in bids
        assert bisect.bisect_right(bids, bid) * 100 >= (percentile - 1) * count
        assert bisect.bisect_left(bids, bid) * 100 <= (percentile + 1) * count


def test_heavy_placements_are_exact_within_sketch_capacity(spark, data_dir, events):
    click_counts = Counter(
        (e["job_id"], e["publisher_id"]) for e in events if e["is_click"]
    )
    rows = collect_sorted_rows(approx_heavy_placements(spark, data_dir))
    assert [row[0] for row in rows] == list(range(1, 21))
    assert [row[3] for row in rows] == [
        count for _, count in click_counts.most_common(20)
    ]
    assert rows == sorted(rows, key=lambda row: (-row[3], row[1], row[2]))
    assert all(
        row[3:] == (click_counts[row[1:3]], click_counts.total()) for row in rows
    )


def test_top_placements_return_full_top_k_with_heavy_hitters_first(spark):
    rows = collect_sorted_rows(
        estimate_top_placements(
            make_clicks_df(spark, 900_000, "if(id % 3 = 0, id % 2, id + 5)")
        )
    )
    assert len({row[1] for row in rows}) == len(rows) == 20
    for _, job_id, _, clicks, total in rows:
        assert (
            total == 900_000
            and abs(clicks - (150_000 if job_id < 2 else 1)) <= total / 10_000
        )
    assert {row[1] for row in rows[:2]} == {0, 1}


def test_top_placements_have_exact_counts_for_uniform_traffic(spark):
    rows = collect_sorted_rows(
        estimate_top_placements(make_clicks_df(spark, 90_000, "id % 30000"), tracked=40)
    )
    assert len({row[1] for row in rows}) == 20 and {row[3:] for row in rows} == {
        (3, 90_000)
    }


def test_overlaps_are_exact_within_sketch_capacity(spark, data_dir):
    applications_df = read_table(spark, data_dir, "job_application")
    applicants = defaultdict(set)
    for publisher, email in collect_sorted_rows(
        applications_df.select("publisher_id", "email").dropna()
    ):
        if email.strip(" "):
            applicants[publisher].add(email.strip(" ").lower())
    assert collect_sorted_rows(approx_applicant_overlap(spark, data_dir)) == [
        (a, b, len(applicants[a] | applicants[b]), len(applicants[a] & applicants[b]))
        for a, b in itertools.combinations(sorted(applicants), 2)
    ]


def test_overlaps_are_within_tolerance_above_sketch_capacity(spark):
    applications_df = spark.range(1_200_000).selectExpr(
        "id % 2 AS publisher_id",
        "concat(id div 2 + id % 2 * 100000, '@mail.test') AS email",
    )
    ((_, _, union_size, intersection_size),) = collect_sorted_rows(
        estimate_publisher_overlaps(applications_df)
    )
    assert (
        abs(union_size - 700_000) < 7_000 and abs(intersection_size - 500_000) < 7_000
    )
