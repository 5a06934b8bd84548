"""Time series reports for campaigns and job groups.

Events are pre-aggregated by day, so each window partition holds at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_from_unix_date,
    stddev_samp,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from clickledger.functions.funnel import (
    CLICK,
    CONVERSION,
    click_spend,
    count_by_event_type,
)
from clickledger.functions.numbers import round_money, nan_to_null
from clickledger.operators.dimensions import get_group_budgets
from clickledger.operators.events import event_date, funnel_events
from clickledger.operators.series import fill_series_gaps
from clickledger.sources.location import read_table, read_tables

# The baseline standard deviation must exceed this for the z-score to be meaningful.
_MIN_STDDEV = 0.001


def compare_trailing_weeks(tracking: DataFrame) -> DataFrame:
    """Compare the trailing 7 calendar days with the prior 7, per campaign and day with events."""
    campaign_window = Window.partitionBy("campaign_id").orderBy("day")
    current_week_window = campaign_window.rangeBetween(-6, 0)
    prior_week_window = campaign_window.rangeBetween(-13, -7)
    rolling_totals = (
        funnel_events(tracking)
        .groupBy("campaign_id", event_date())
        .agg(*count_by_event_type(CLICK, CONVERSION), click_spend())
        .withColumn("day", unix_date("event_date"))
        .select(
            "campaign_id",
            "event_date",
            F.sum("clicks").over(current_week_window).alias("clicks_7d"),
            F.sum("conversion").over(current_week_window).alias("conversion_7d"),
            F.sum("spend").over(current_week_window).alias("spend_7d"),
            zeroifnull(F.sum("spend").over(prior_week_window)).alias("prior_spend_7d"),
        )
    )
    has_prior_spend = round_money("prior_spend_7d") != 0
    return rolling_totals.withColumns(
        {
            "spend_ratio": when(
                has_prior_spend, try_divide("spend_7d", "prior_spend_7d")
            ),
            "cost_per_conversion_7d": try_divide("spend_7d", "conversion_7d"),
        }
    )


def detect_spend_anomalies(
    tracking: DataFrame, baseline_days: int = 14, min_z: float = 3.0
) -> DataFrame:
    """Return days when campaign spend is at least ``min_z`` standard deviations from its baseline.

    The baseline covers the preceding ``baseline_days`` days. Days without clicks count as zero
    spend, so drops are detected as well as spikes.
    """
    daily_spend = (
        funnel_events(tracking.filter(col("campaign_id") != 0), CLICK)
        .groupBy("campaign_id", unix_date(event_date()).alias("day"))
        .agg(click_spend())
    )

    def build_baseline_columns(window: WindowSpec) -> dict[str, Column]:
        baseline_window = window.rowsBetween(-baseline_days, -1)
        return {
            "baseline_mean": avg("spend").over(baseline_window),
            "baseline_stddev": stddev_samp("spend").over(baseline_window),
            "days_known": count("*").over(baseline_window),
        }

    spend_with_baseline = fill_series_gaps(
        daily_spend,
        "campaign_id",
        "day",
        ["spend"],
        baseline_days,
        build_baseline_columns,
    ).select(
        "campaign_id",
        date_from_unix_date("day").alias("event_date"),
        "spend",
        "baseline_mean",
        "baseline_stddev",
        "days_known",
    )
    z_score = try_divide(col("spend") - col("baseline_mean"), "baseline_stddev")
    return (
        spend_with_baseline.withColumn("z_score", z_score)
        .filter(col("days_known") == baseline_days)
        .filter(nan_to_null("baseline_stddev") > _MIN_STDDEV)
        .filter(F.round(F.abs("z_score"), 6) >= min_z)
        .drop("days_known")
    )


def compute_budget_utilization(tracking: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute each job group's daily and cumulative spend against its budget."""
    running_window = Window.partitionBy("group_id").orderBy("event_date")
    return (
        funnel_events(tracking, CLICK)
        .groupBy("group_id", event_date())
        .agg(click_spend())
        .withColumn("spend_to_date", F.sum("spend").over(running_window))
        .join(get_group_budgets(groups), "group_id")
        .withColumns(
            {
                "used_share": when(
                    col("budget") > 0, try_divide("spend_to_date", "budget")
                ),
                "over_budget": round_money("spend_to_date") > col("budget"),
            }
        )
    )


def campaign_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rolling seven-day metrics per campaign."""
    return compare_trailing_weeks(read_table(spark, data_dir, "tracking"))


def detect_campaign_spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days when a campaign's spend spikes or drops relative to the previous two weeks."""
    return detect_spend_anomalies(read_table(spark, data_dir, "tracking"))


def group_budget_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report budget pacing per job group."""
    return compute_budget_utilization(
        *read_tables(spark, data_dir, "tracking", "job_group")
    )
