"""Advertiser spend and assignee portfolio reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, nullifzero, when

from clickledger.functions.funnel import (
    CLICK,
    FUNNEL_COUNTS,
    click_spend,
    count_by_event_type,
)
from clickledger.functions.numbers import (
    ratio_or_zero,
    sum_columns,
    fill_nulls_with_zero,
)
from clickledger.operators.dimensions import get_job_owners
from clickledger.operators.events import funnel_events
from clickledger.operators.joins import join_aggregate
from clickledger.sources.location import read_tables

_ROLLUP_LEVELS = ("company_id", "campaign_id", "group_id")


def build_company_rollup(tracking: DataFrame, jobs: DataFrame) -> DataFrame:
    """Roll up totals at platform, company, campaign and group grain. Company 0 means unknown.

    The rollup quadruples its input rows, so events are pre-aggregated by job.
    """
    job_totals = (
        funnel_events(tracking)
        .groupBy("job_id", "campaign_id", "group_id")
        .agg(*count_by_event_type(), click_spend())
        .join(get_job_owners(jobs), "job_id", "left")
        .withColumns(fill_nulls_with_zero("company_id"))
    )
    grain = (
        when(col("group_id").isNotNull(), "group")
        .when(col("campaign_id").isNotNull(), "campaign")
        .when(col("company_id").isNotNull(), "company")
        .otherwise("total")
    )
    distinct_jobs = count_distinct(nullifzero("job_id")).alias("jobs")
    return (
        job_totals.rollup(*_ROLLUP_LEVELS)
        .agg(distinct_jobs, *sum_columns(*FUNNEL_COUNTS, "spend"))
        .select(
            grain.alias("grain"), "*", ratio_or_zero("spend", "clicks").alias("bid_set")
        )
    )


def summarize_portfolios(
    assignees: DataFrame, jobs: DataFrame, tracking: DataFrame
) -> DataFrame:
    """Aggregate companies, jobs, clicks and spend per assigned staff user.

    ``credited_spend`` splits a company's spend evenly among its active assignees.
    """
    active_assignees = assignees.filter("is_active = 1")
    assignments = active_assignees.select("user_id", "company_id").dropna().distinct()
    job_traffic = (
        funnel_events(tracking, CLICK)
        .groupBy("job_id")
        .agg(*count_by_event_type(CLICK), click_spend())
    )
    company_totals = (
        get_job_owners(jobs)
        .join(job_traffic, "job_id", "left")
        .groupBy("company_id")
        .agg(count("*").alias("jobs"), *sum_columns("clicks", "spend"))
    )
    managed_companies = (
        assignments.groupBy("company_id")
        .agg(count("*").alias("users"))
        .join(company_totals, "company_id", "left")
        .withColumns(fill_nulls_with_zero("jobs", "clicks", "spend"))
        .withColumn("credited_spend", col("spend") / col("users"))
    )
    return (
        join_aggregate(assignments, managed_companies, "company_id")
        .groupBy("user_id")
        .agg(
            count("*").alias("companies"),
            *sum_columns("jobs", "clicks", "spend", "credited_spend"),
        )
    )


def company_campaign_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spend and funnel totals for drilling down from the platform to a job group."""
    return build_company_rollup(*read_tables(spark, data_dir, "tracking", "job"))


def assignee_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each assignee's portfolio, splitting credit for jointly managed companies."""
    return summarize_portfolios(
        *read_tables(spark, data_dir, "user_client_assignee", "job", "tracking")
    )
