"""Recommend jobs to registered applicants using item-to-item co-occurrence.

Two jobs co-occur each time a user applies to them within a few applications of each other. This is
linear in the number of applications, whereas pairing all of a user's jobs would be quadratic. Each
job gets a ranked candidate list, and one global list holds the trending jobs. A user's score for a
job is its maximum across that user's lists.

Because the score is a maximum, a user with *n* applications needs at most the first *n* + *k*
entries of each list. Reading to that depth gives the exact top *k* without scoring every job.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    unix_seconds,
)

from clickledger import defaults
from clickledger.functions import clock
from clickledger.models.evaluation import Prediction, EvaluationMetric
from clickledger.operators.joins import join_aggregate
from clickledger.operators.ranking import top_per_group
from clickledger.operators.running import (
    running_sum,
    with_range_slices,
    with_running_aggregates,
)
from clickledger.sources.location import read_table
from clickledger.workspace import materialize

# Two jobs co-occur if they are at most this many applications apart in a user's history.
LINK_DISTANCE = 6

HALF_LIFE_DAYS = 10

# Smoothing term added to a job's total count, so that a single co-occurrence is not overweighted.
_PRIOR_LINKS = 5.0

# Weight of the trending list relative to a user's per-job lists.
_TREND_WEIGHT = 0.5

# Histories are processed in overlapping slices of this length. It affects performance only.
_SLICE_LENGTH = 10_000

# Candidate lists are joined in pages of this many entries.
_PAGE_SIZE = 16


def build_job_recommendations(
    applications: DataFrame,
    holdout_start: datetime,
    k: int = 10,
    max_distance: int = LINK_DISTANCE,
) -> Prediction:
    """Recommend ``k`` unseen jobs to each user who applied before ``holdout_start``.

    Only those earlier applications are used for training. The metric is the number of users who
    later applied to a recommended job. The baseline recommends the jobs with the most applicants.
    A larger ``max_distance`` yields more but weaker co-occurrences, at proportionally higher cost.
    """
    user_jobs = (
        applications.select("user_id", "job_id", "created_date")
        .dropna()
        .groupBy("user_id", "job_id")
        .agg(F.min("created_date").alias("applied_at"))
    )
    is_training = col("applied_at") < clock.timestamp_literal(holdout_start)
    history_lengths = (
        user_jobs.filter(is_training)
        .groupBy("user_id")
        .agg(count("*").alias("history_length"))
    )
    history = materialize(
        join_aggregate(user_jobs.filter(is_training), history_lengths, "user_id")
    )
    popularity = _compute_job_popularity(history, holdout_start)

    job_lists = history.select(
        "user_id", "history_length", _job_list_key(col("job_id"))
    )
    global_list = history.select(
        "user_id", "history_length", _global_list_key()
    ).distinct()
    trending = popularity.select(
        _global_list_key(), "job_id", col("trend") * _TREND_WEIGHT
    )
    candidates = _score_related_jobs(
        count_job_cooccurrences(history, max_distance), popularity
    ).union(trending)
    recommendations = materialize(
        _top_k_unseen_jobs(job_lists.union(global_list), candidates, history, k)
    )

    popular_jobs = popularity.select(
        _global_list_key(), "job_id", col("users").alias("score")
    )
    baseline = _top_k_unseen_jobs(global_list, popular_jobs, history, k)
    holdout = user_jobs.filter(~is_training).join(global_list, "user_id", "left_semi")
    return Prediction(
        recommendations, _evaluate_hits(holdout, recommendations, baseline)
    )


def count_job_cooccurrences(
    history: DataFrame, max_distance: int, slice_length: int = _SLICE_LENGTH
) -> DataFrame:
    """Count the histories in which ``source`` and ``job_id`` are at most ``max_distance`` apart."""
    sort_columns = ["applied_at", "job_id"]
    numbered = with_running_aggregates(
        with_range_slices(
            history.select("user_id", *sort_columns), "user_id", *sort_columns
        ),
        {"place": running_sum(lit(1))},
        keys=["user_id"],
        order=sort_columns,
        slice_by=col("slice"),
    )
    # Replicate each row into earlier slices within max_distance to count cross-boundary pairs.
    primary_slice = floor(col("place") / slice_length)
    first_slice = floor(greatest(col("place") - max_distance, lit(0)) / slice_length)
    lookahead = (
        Window.partitionBy("user_id", "slice")
        .orderBy("place")
        .rowsBetween(1, max_distance)
    )
    return (
        numbered.withColumn("slice", explode(sequence(first_slice, primary_slice)))
        .withColumn("following", collect_list("job_id").over(lookahead))
        .filter(col("slice") == primary_slice)
        .select("job_id", explode("following").alias("other"))
        .selectExpr("stack(2, job_id, other, other, job_id) AS (source, job_id)")
        .groupBy("source", "job_id")
        .count()
    )


def recommend_jobs(
    spark: SparkSession, data_dir: str, holdout_start: datetime = defaults.HOLDOUT_START
) -> DataFrame:
    """Return the top ten job recommendations for each registered applicant, ranked by score."""
    applications = read_table(spark, data_dir, "job_application")
    return build_job_recommendations(applications, holdout_start).reported()


def _job_list_key(job_id: Column) -> Column:
    return job_id.cast("string").alias("list")


def _global_list_key() -> Column:
    return lit("everyone").alias("list")


def _compute_job_popularity(history: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each job's applicant count (``users``), ``trend`` and ``momentum``.

    Trend is the job's recency-weighted share of applications. Momentum is that share divided by
    its unweighted share.
    """
    age_days = (clock.to_epoch_seconds(as_of) - unix_seconds("applied_at")) / clock.DAY
    decayed_count = F.sum(0.5 ** (age_days / HALF_LIFE_DAYS))
    total_count, total_decayed_count = history.agg(count("*"), decayed_count).first()
    trend = decayed_count / (total_decayed_count or 1.0)
    return history.groupBy("job_id").agg(
        count("*").alias("users"),
        trend.alias("trend"),
        (trend * total_count / count("*")).alias("momentum"),
    )


def _score_related_jobs(cooccurrences: DataFrame, popularity: DataFrame) -> DataFrame:
    """Score related jobs as smoothed co-occurrence share times momentum, plus weighted trend."""
    totals = cooccurrences.groupBy("source").agg(F.sum("count").alias("links"))
    score = col("count") / (col("links") + _PRIOR_LINKS) * col("momentum")
    joined = join_aggregate(
        join_aggregate(cooccurrences, totals, "source"), popularity, "job_id"
    )
    blended_score = score + col("trend") * _TREND_WEIGHT
    return joined.select(
        _job_list_key(col("source")), "job_id", blended_score.alias("score")
    )


def _top_k_unseen_jobs(
    user_lists: DataFrame, list_entries: DataFrame, history: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` jobs on each user's candidate lists, excluding jobs in their history."""
    sort_columns = ["descending", "job_id"]
    sliced = with_range_slices(
        list_entries.withColumn("descending", -col("score")), "list", *sort_columns
    )
    ranked = with_running_aggregates(
        sliced,
        {"place": running_sum(lit(1))},
        keys=["list"],
        order=sort_columns,
        slice_by=col("slice"),
    )
    max_rank = least(col("history_length") + k, col("count"))
    candidates = (
        join_aggregate(user_lists, sliced.groupBy("list").count(), "list")
        .withColumn("page", explode(sequence(lit(1), ceil(max_rank / _PAGE_SIZE))))
        .join(
            ranked.withColumn("page", ceil(col("place") / _PAGE_SIZE)), ["list", "page"]
        )
        .filter(col("place") <= max_rank)
        .groupBy("user_id", "job_id")
        .agg(F.max("score").alias("score"))
        .join(history, ["user_id", "job_id"], "left_anti")
    )
    top_jobs = top_per_group(
        candidates, ["user_id"], [desc("score"), "job_id"], k, "job_rank"
    )
    return top_jobs.select("user_id", "job_rank", "job_id")


def _evaluate_hits(
    holdout: DataFrame, recommendations: DataFrame, baseline: DataFrame
) -> EvaluationMetric:
    join_keys = ["user_id", "job_id"]
    best_ranks = (
        holdout.join(
            recommendations.withColumnRenamed("job_rank", "model"), join_keys, "left"
        )
        .join(baseline.withColumnRenamed("job_rank", "baseline"), join_keys, "left")
        .groupBy("user_id")
        .agg(F.min("model").alias("model"), F.min("baseline").alias("baseline"))
    )
    counts = best_ranks.agg(count("*"), count("model"), count("baseline"))
    return EvaluationMetric("users with a hit", *counts.first())
