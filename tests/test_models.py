import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, explode, expr, lit, sequence, when

from clickledger import schemas
from clickledger.defaults import HOLDOUT_START as HOLDOUT
from clickledger.functions import clock
from clickledger.models.application_match import train_and_score_holdout
from clickledger.models.click_allocation import allocate_unattributed_clicks
from clickledger.models.click_forecast import build_weekly_forecast
from clickledger.models.click_fraud import detect_click_fraud, compute_fraud_scores
from clickledger.models.conversion_share import estimate_conversion_shares
from clickledger.models.job_segments import FEATURES, assign_segments, segment_jobs
from clickledger.models.recommendations import (
    count_job_cooccurrences,
    build_job_recommendations,
)
from clickledger.operators.events import decode_event_times
from clickledger.sources.location import read_table, read_tables
from clickledger.statements import load_statements
from tests.builders import make_event, make_df, write_data_dir
from tests.comparison import assert_same_table, collect_sorted_rows, run_sql


def test_allocation_matches_brute_force(spark, awkward_dir):
    events = run_sql(load_statements()["funnel_events"], awkward_dir).to_pylist()
    counts = Counter((e["job_id"], e["publisher_id"]) for e in events if e["is_click"])
    attributed = {pair: count for pair, count in counts.items() if all(pair)}
    pools_by_pair = {
        (job, publisher): [(job, 0), (0, publisher), (0, 0)]
        for job, publisher in attributed
    }
    estimates = dict(attributed)
    for _ in range(20):
        totals = Counter()
        for pair, estimate in estimates.items():
            totals.update(dict.fromkeys(pools_by_pair[pair], estimate))
        estimates = {
            pair: attributed[pair]
            + sum(counts[pool] * value / totals[pool] for pool in pools_by_pair[pair])
            for pair, value in estimates.items()
        }
    expected = [
        (*p, attributed[p], pytest.approx(estimates[p], rel=1e-12))
        for p in sorted(attributed)
    ]
    assert (
        collect_sorted_rows(allocate_unattributed_clicks(spark, awkward_dir))
        == expected
    )


def test_match_model_auc_beats_screening_score(spark, large_sample_dir, tmp_path):
    applications, jobs = read_tables(spark, large_sample_dir, "job_application", "job")
    prediction = train_and_score_holdout(
        applications, jobs, HOLDOUT, f"{tmp_path}/model"
    )
    labelled = applications.where("is_review = 1 AND is_match IN (0, 1)")
    eval_pdf = prediction.rows.join(labelled, expr("id = application_id")).toPandas()

    def compute_auc(scores):
        is_positive = eval_pdf.is_match == 1
        return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
            ~is_positive
        ).sum()

    metrics = prediction.quality
    assert metrics.model == pytest.approx(compute_auc(eval_pdf.match_probability))
    assert metrics.baseline == pytest.approx(compute_auc(eval_pdf.score.fillna(0.5)))
    assert metrics.cases == len(eval_pdf) and metrics.model > metrics.baseline + 0.01


def test_match_scores_ignore_holdout_outcomes_and_handle_edge_cases(
    spark, awkward_dir, tmp_path
):
    applications, jobs = read_tables(spark, awkward_dir, "job_application", "job")
    is_training = col("created_date") < clock.timestamp_literal(HOLDOUT)
    outcome_columns = (
        "status",
        "is_active",
        "is_review",
        "is_match",
        "is_contacted",
        "is_rejected",
    )
    masked_df = applications.withColumns(
        {name: when(is_training, col(name)) for name in outcome_columns}
    )
    scores = train_and_score_holdout(applications, jobs, HOLDOUT, f"{tmp_path}/a").rows
    masked_scores = train_and_score_holdout(
        masked_df, jobs, HOLDOUT, f"{tmp_path}/b"
    ).rows
    probabilities = dict(collect_sorted_rows(scores))
    assert probabilities == pytest.approx(
        dict(collect_sorted_rows(masked_scores)), abs=1e-4
    )
    assert len(probabilities) == applications.where(~is_training).count()
    assert all(0 < probability < 1 for probability in probabilities.values())


def test_conversion_shares_beat_global_share_baseline(spark, large_sample_dir):
    tracking, jobs = read_tables(spark, large_sample_dir, "tracking", "job")
    prediction = estimate_conversion_shares(tracking, jobs, HOLDOUT)
    shares = {row[:2]: row[4] for row in collect_sorted_rows(prediction.rows)}
    holdout_events = run_sql(
        f"{load_statements()['funnel_events']} WHERE event_date >= '{HOLDOUT.date()}'"
        " AND is_click + is_conversion = 1 AND job_id <> 0 AND publisher_id <> 0",
        large_sample_dir,
    )
    outcomes = collect_sorted_rows(holdout_events, "job_id", "publisher_id", "is_click")
    log_loss = -np.mean(
        [
            math.log(abs(is_click - shares[job, publisher]))
            for job, publisher, is_click in outcomes
        ]
    )
    assert shares.keys() == {outcome[:2] for outcome in outcomes}
    assert prediction.quality.model == pytest.approx(log_loss)
    assert log_loss < 0.97 * prediction.quality.baseline


def test_holdout_events_do_not_leak_into_share_estimates(spark, awkward_dir):
    tracking, jobs = read_tables(spark, awkward_dir, "tracking", "job")
    holdout_events = decode_event_times(tracking).where(
        col("event_second") >= clock.to_epoch_seconds(HOLDOUT)
    )
    augmented_tracking = tracking.union(
        holdout_events.where("custom_track = 'click'").drop("event_second")
    )
    shares = estimate_conversion_shares(tracking, jobs, HOLDOUT).rows
    assert_same_table(
        estimate_conversion_shares(augmented_tracking, jobs, HOLDOUT).rows, shares
    )
    assert all(
        0 < share < 1 for (share,) in collect_sorted_rows(shares, "conversion_share")
    )


@pytest.mark.parametrize(
    "first_day", [date(2024, 2, 14), date(2024, 2, 26), date(2024, 3, 4)]
)
def test_forecast_beats_seasonal_naive_baseline(spark, large_sample_dir, first_day):
    metrics = build_weekly_forecast(
        read_table(spark, large_sample_dir, "tracking"), first_day
    ).quality
    assert metrics.cases > 3_500 and metrics.model < metrics.baseline


def test_forecast_is_robust_to_duplicate_click_spike(spark, large_sample_dir):
    click = make_df(
        spark, schemas.TRACKING, [make_event("2024-02-20 08:00:00", campaign_id=5)]
    )
    duplicate_clicks = click.withColumn(
        "copy", explode(sequence(lit(1), lit(150_000)))
    ).drop("copy")
    tracking = read_table(spark, large_sample_dir, "tracking").union(duplicate_clicks)
    metrics = build_weekly_forecast(tracking, date(2024, 3, 4)).quality
    assert metrics.model < metrics.baseline


def test_forecast_preserves_weekly_seasonality_and_ignores_future_events(spark):
    start = clock.utc("2024-01-01 12:00:00")
    daily_clicks = [8, 8, 8, 8, 6, 2, 2]
    history = [
        make_event(start + timedelta(days=day))
        for day in range(21)
        for _ in range(daily_clicks[day % 7])
    ]
    future_events = [
        make_event("2024-01-22", campaign_id=campaign)
        for campaign in (4, 5)
        for _ in range(50)
    ]
    tracking = make_df(
        spark,
        schemas.TRACKING,
        [*history, *future_events, make_event(start, campaign_id=None)],
    )
    assert collect_sorted_rows(
        build_weekly_forecast(tracking, date(2024, 1, 22)).rows
    ) == [
        (4, date(2024, 1, 22 + day), clicks, pytest.approx(clicks))
        for day, clicks in enumerate(daily_clicks)
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_segments_are_compact_and_reproducible_from_saved_model(
    spark, request, tmp_path, folder
):
    segments = segment_jobs(spark, request.getfixturevalue(folder), f"{tmp_path}/model")
    jobs = segments.toPandas()
    points = jobs[list(FEATURES)] / jobs[list(FEATURES)].std()
    centroids = points.groupby(jobs.segment).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == jobs.segment).mean() >= 0.98
    total_sum_of_squares = ((points - points.mean()) ** 2).sum().sum()
    assert squared_distances[jobs.index, jobs.segment].sum() <= total_sum_of_squares / 2
    saved_model = PipelineModel.load(f"{tmp_path}/model")
    assert_same_table(assign_segments(saved_model, segments.drop("segment")), segments)


def test_segmentation_handles_few_identical_jobs_and_non_finite_features(
    spark, tmp_path, awkward_dir
):
    identical_job_events = [
        make_event("2024-01-01", job_id=job) for job in (1, 2) for _ in range(10)
    ]
    rows = collect_sorted_rows(
        segment_jobs(spark, write_data_dir(tmp_path, tracking=identical_job_events)),
        "segment",
    )
    assert len(rows) == 2 and rows[0] == rows[1]
    edge_case_rows = collect_sorted_rows(segment_jobs(spark, awkward_dir), "segment")
    assert all(0 <= segment < 5 for (segment,) in edge_case_rows)


def test_recommendations_beat_popularity_baseline(spark, large_sample_dir):
    applications = read_table(spark, large_sample_dir, "job_application")
    prediction = build_job_recommendations(applications, HOLDOUT)
    train_jobs = defaultdict(set)
    holdout_jobs = defaultdict(set)
    recommended_jobs = defaultdict(list)
    valid_applications = applications.select(
        "created_date", "user_id", "job_id"
    ).dropna()
    for created, user, job in collect_sorted_rows(valid_applications):
        if clock.utc(created) < HOLDOUT:
            train_jobs[user].add(job)
        elif user in train_jobs and job not in train_jobs[user]:
            holdout_jobs[user].add(job)
    for user, _, job in collect_sorted_rows(prediction.rows):
        recommended_jobs[user].append(job)
    applicant_counts = Counter(job for jobs in train_jobs.values() for job in jobs)
    popular_jobs = sorted(
        applicant_counts, key=lambda job: (-applicant_counts[job], job)
    )

    assert recommended_jobs.keys() == train_jobs.keys()
    assert all(
        len(applicant_counts.keys() & set(jobs) - train_jobs[user]) == 10
        for user, jobs in recommended_jobs.items()
    )
    hits = sum(
        bool(jobs.intersection(recommended_jobs[user]))
        for user, jobs in holdout_jobs.items()
    )
    baseline_hits = sum(
        bool(
            jobs.intersection(
                [job for job in popular_jobs if job not in train_jobs[user]][:10]
            )
        )
        for user, jobs in holdout_jobs.items()
    )
    metrics = prediction.quality
    assert (metrics.cases, metrics.model, metrics.baseline) == (
        len(holdout_jobs),
        hits,
        baseline_hits,
    )
    assert hits > 1.5 * baseline_hits


def test_recommends_all_unseen_jobs_to_heavy_user_and_ignores_holdout(spark):
    interactions = [(1, job, "2024-01-01") for job in range(60)] + [
        (2, 0, "1970-01-01")
    ]
    interactions += [(3, job, "2024-01-02") for job in (70, 71)]
    interactions += [(1, 70, "2024-03-01"), (4, 80, "2024-03-01")]
    rows = [
        {"user_id": u, "job_id": j, "created_date": clock.utc(t)}
        for u, j, t in interactions
    ]
    recommendations = build_job_recommendations(
        make_df(spark, schemas.JOB_APPLICATION, rows), HOLDOUT
    ).rows
    assert collect_sorted_rows(recommendations.where("user_id = 1")) == [
        (1, 1, 70),
        (1, 2, 71),
    ]
    assert collect_sorted_rows(recommendations.groupBy("user_id").count()) == [
        (1, 2),
        (2, 10),
        (3, 10),
    ]
    train_only_prediction = build_job_recommendations(
        make_df(spark, schemas.JOB_APPLICATION, rows[:-2]), HOLDOUT
    )
    assert_same_table(train_only_prediction.rows, recommendations)


@pytest.mark.parametrize("slice_length", [2, 7, 10_000])
def test_job_cooccurrences_are_independent_of_slice_length(spark, slice_length):
    histories = {1: random.Random(1).sample(range(60), 40), 2: [3, 5, 4]}
    rows = [
        (user, job, time)
        for user, jobs in histories.items()
        for time, job in enumerate(jobs)
    ]
    history = spark.createDataFrame(rows, "user_id long, job_id long, applied_at long")
    expected = Counter(
        (a, b) for u, a, s in rows for v, b, t in rows if u == v and 0 < abs(s - t) <= 6
    )
    cooccurrences = collect_sorted_rows(
        count_job_cooccurrences(history, 6, slice_length)
    )
    assert cooccurrences == sorted((*pair, count) for pair, count in expected.items())


def test_flags_injected_bots_but_not_legitimate_high_traffic_hours(spark):
    rng = random.Random(5)
    start = clock.utc("2024-01-01")
    events = []
    for job in range(1, 81):
        for _ in range(rng.choice([2, 10, 40, 600])):
            event_time = start + timedelta(seconds=rng.randrange(3_600))
            event_types = ["click", "conversion"] if rng.random() < 0.1 else ["click"]
            events += [
                make_event(event_time, event_type, job_id=job)
                for event_type in event_types
            ]
    bots = {
        101: (40, 1),
        102: (120, 5),
        103: (300, 4),
        104: (360, 10),
        105: (18_000, 0.2),
    }
    bots |= {200 + minutes: (60 * minutes, 1) for minutes in (2, 5, 10, 20, 30, 45, 60)}
    for job, (clicks, interval) in bots.items():
        events += [
            make_event(start + timedelta(seconds=n * interval), job_id=job)
            for n in range(clicks)
        ]
    tracking = make_df(spark, schemas.TRACKING, events)
    scores = compute_fraud_scores(
        tracking, make_df(spark, schemas.MASTER_PUBLISHER, [])
    )
    disputes = collect_sorted_rows(
        scores.where("is_suspect OR disputed_spend > 0"), "job_id", "disputed_spend"
    )
    assert disputes == [(job, float(clicks)) for job, (clicks, _) in bots.items()]


def test_every_hour_with_clicks_gets_a_fraud_score(spark, awkward_dir):
    events = run_sql(load_statements()["funnel_events"], awkward_dir).to_pylist()
    click_events = [e for e in events if e["is_click"]]
    hourly_clicks = Counter(
        (e["job_id"], e["publisher_id"], e["hour_start"]) for e in click_events
    )
    scores = detect_click_fraud(spark, awkward_dir)
    expected = sorted(
        (*key, clicks) for key, clicks in hourly_clicks.items() if all(key)
    )
    assert (
        collect_sorted_rows(scores, "job_id", "publisher_id", "hour_start", "clicks")
        == expected
    )
    assert all(
        0 <= score <= 1 for (score,) in collect_sorted_rows(scores, "fraud_score")
    )
