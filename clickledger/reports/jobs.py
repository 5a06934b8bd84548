"""Performance reports for individual job advertisements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    datediff,
    lit,
    try_divide,
)

from clickledger.functions import clock
from clickledger.functions.funnel import (
    CLICK,
    CONVERSION,
    FUNNEL_COUNTS,
    click_spend,
    count_by_event_type,
)
from clickledger.functions.numbers import round_money, sum_columns
from clickledger.operators.dimensions import get_job_owners
from clickledger.operators.events import event_date, event_week, funnel_events
from clickledger.operators.ranking import top_per_group
from clickledger.sources.location import read_table, read_tables
from clickledger.workspace import materialize


def compute_daily_job_metrics(tracking: DataFrame, jobs: DataFrame) -> DataFrame:
    """Compute daily funnel counts, spend and unit costs per job. Ratios use the daily totals.

    Active hours are aggregated into an integer bitmask to avoid a second shuffle.
    """
    hour_bit = call_function(
        "shiftleft", lit(1), clock.hour_from_epoch(col("event_second"))
    )
    active_hours = bit_count(bit_or(hour_bit)).cast("bigint")
    return (
        funnel_events(tracking)
        .groupBy("job_id", event_date())
        .agg(*count_by_event_type(), active_hours.alias("active_hours"), click_spend())
        .join(get_job_owners(jobs), "job_id", "left")
        .select(
            "job_id",
            "event_date",
            "company_id",
            *FUNNEL_COUNTS,
            "active_hours",
            "spend",
            try_divide("spend", "clicks").alias("cost_per_click"),
            try_divide("conversion", "clicks").alias("conversion_rate"),
            try_divide("spend", "qualified").alias("cost_per_qualified"),
        )
    )


def get_top_jobs_by_spend(
    tracking: DataFrame, jobs: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` jobs by spend per company and week, with their share of its spend."""
    group_keys = ["company_id", "week_start"]
    weekly_job_totals = materialize(
        funnel_events(tracking, CLICK)
        .groupBy("job_id", event_week())
        .agg(*count_by_event_type(CLICK), click_spend())
        .join(get_job_owners(jobs).dropna(), "job_id")
    )
    company_totals = weekly_job_totals.groupBy(*group_keys).agg(
        F.sum("spend").alias("company_spend")
    )
    sort_order = [round_money("spend").desc(), "job_id"]
    top_jobs = top_per_group(weekly_job_totals, group_keys, sort_order, k, "job_rank")
    return top_jobs.join(company_totals, group_keys).select(
        *group_keys,
        "job_rank",
        "job_id",
        "clicks",
        "spend",
        try_divide("spend", "company_spend").alias("spend_share"),
    )


def build_launch_cohorts(tracking: DataFrame) -> DataFrame:
    """Aggregate traffic by cohort (a job's first active week) and cohort age in weeks.

    Each window partition holds one row per week, regardless of job or cohort event volume.
    """
    weekly_job_totals = (
        funnel_events(tracking.filter(col("job_id") != 0))
        .groupBy("job_id", event_week())
        .agg(*count_by_event_type(CLICK, CONVERSION), click_spend())
        .withColumn(
            "cohort_week", F.min("week_start").over(Window.partitionBy("job_id"))
        )
    )
    age_weeks = (
        (datediff("week_start", "cohort_week") / 7).cast("int").alias("age_weeks")
    )
    # Every job is active in its first week, so the maximum active count is the cohort size.
    cohort_size = F.max("active_jobs").over(Window.partitionBy("cohort_week"))
    return (
        weekly_job_totals.groupBy("cohort_week", age_weeks)
        .agg(
            count("*").alias("active_jobs"),
            *sum_columns("clicks", "conversion", "spend"),
        )
        .select(
            "cohort_week",
            "age_weeks",
            cohort_size.alias("cohort_jobs"),
            "active_jobs",
            (col("active_jobs") / cohort_size).alias("active_share"),
            "clicks",
            "conversion",
            "spend",
        )
    )


def daily_job_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly fact's metrics at job and day grain."""
    return compute_daily_job_metrics(*read_tables(spark, data_dir, "tracking", "job"))


def top_jobs_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top five jobs by spend per company and week."""
    return get_top_jobs_by_spend(*read_tables(spark, data_dir, "tracking", "job"))


def job_launch_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic decay after launch for each weekly job cohort."""
    return build_launch_cohorts(read_table(spark, data_dir, "tracking"))
