"""Allocate clicks with a missing job or publisher id across their candidate placements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, when

from clickledger.functions.funnel import CLICK
from clickledger.functions.numbers import fill_nulls_with_zero
from clickledger.operators.events import PLACEMENT_KEY, funnel_events, has_placement
from clickledger.operators.joins import broadcast_if_small
from clickledger.sources.location import read_table
from clickledger.workspace import materialize, scratch_folder

# Iterations between materializations share one shuffle by job, but each doubles the query plan size.
_ITERATIONS_PER_WRITE = 3


def allocate_clicks(tracking: DataFrame, iterations: int = 20) -> DataFrame:
    """Estimate each known placement's clicks, including its share of unattributed clicks.

    Uses expectation maximisation (EM) for a table of partially classified counts. Clicks with only
    a job id, only a publisher id or neither are grouped into pools. Each iteration splits every
    pool among its placements in proportion to their previous estimates.
    """
    with scratch_folder(tracking.sparkSession, "allocation") as scratch_dir:
        click_counts = materialize(
            funnel_events(tracking, CLICK).groupBy(*PLACEMENT_KEY).count(), scratch_dir
        )
        global_pool, num_publishers = click_counts.agg(
            F.sum(when(expr("job_id = 0 AND publisher_id = 0"), col("count"))),
            count_distinct("publisher_id"),
        ).first()
        estimates = _with_pools(click_counts)
        for iteration in range(iterations):
            if iteration == 0 or iteration % _ITERATIONS_PER_WRITE == 1:
                estimates = materialize(estimates, scratch_dir)
            # The first iteration allocates every pool, so the total is constant afterwards.
            if iteration <= 1:
                (total_clicks,) = estimates.agg(F.sum("estimated_clicks")).first()
            estimates = _run_em_iteration(
                estimates, (global_pool or 0) / (total_clicks or 1), num_publishers
            )
        return materialize(
            estimates.select(*PLACEMENT_KEY, "known_clicks", "estimated_clicks")
        )


def allocate_unattributed_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the total click count for each job and publisher pair."""
    return allocate_clicks(read_table(spark, data_dir, "tracking"))


def _with_pools(click_counts: DataFrame) -> DataFrame:
    """Return the known placements with their initial estimates and job and publisher pool sizes."""
    job_pools = click_counts.filter("publisher_id = 0").selectExpr(
        "job_id", "count AS job_pool"
    )
    publisher_pools = click_counts.filter("job_id = 0").selectExpr(
        "publisher_id", "count AS publisher_pool"
    )
    return (
        click_counts.filter(has_placement())
        .selectExpr(
            *PLACEMENT_KEY, "count AS known_clicks", "double(count) AS estimated_clicks"
        )
        .join(job_pools, "job_id", "left")
        .join(publisher_pools, "publisher_id", "left")
        .withColumns(fill_nulls_with_zero("job_pool", "publisher_pool"))
    )


def _run_em_iteration(
    estimates: DataFrame, global_rate: float, num_publishers: int
) -> DataFrame:
    """Update the click estimates with one EM iteration.

    Job totals use a window, since a job has only one row per publisher. A publisher's partition
    would be too large for a window, so its totals are aggregated and joined back.
    """
    estimate = col("estimated_clicks")
    job_rate = col("job_pool") / F.sum(estimate).over(Window.partitionBy("job_id"))
    publisher_rates = estimates.groupBy("publisher_id").agg(
        (F.max("publisher_pool") / F.sum(estimate)).alias("publisher_rate")
    )
    with_rates = estimates.withColumn("job_rate", job_rate).join(
        broadcast_if_small(publisher_rates, num_publishers), "publisher_id"
    )
    allocated_clicks = estimate * (
        col("job_rate") + col("publisher_rate") + global_rate
    )
    updated = with_rates.withColumn(
        "estimated_clicks", col("known_clicks") + allocated_clicks
    )
    return updated.drop("job_rate", "publisher_rate")
