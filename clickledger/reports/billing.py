"""Advertiser billing reports. Duplicate and retried clicks are charged once, at the lowest bid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    last,
    lower,
    max_by,
    trunc,
    unix_seconds,
    zeroifnull,
)

from clickledger.functions import clock
from clickledger.functions.funnel import CLICK
from clickledger.functions.numbers import null_or_nan_to_zero, sum_columns
from clickledger.operators.dimensions import get_job_owners
from clickledger.operators.events import event_date, funnel_events
from clickledger.plans.companies import company_history
from clickledger.sources.location import read_tables


def build_monthly_statements(
    tracking: DataFrame, jobs: DataFrame, companies: DataFrame
) -> DataFrame:
    """Compute monthly click spend and fees per company using the terms in the company table."""
    terms = companies.select(
        col("id").alias("company_id"), "flat_rate", "percentage_of_click"
    )
    fee = (
        null_or_nan_to_zero("flat_rate")
        + col("spend") * null_or_nan_to_zero("percentage_of_click") / 100
    )
    return (
        _aggregate_charges(_month_start(), tracking, jobs)
        .withColumnRenamed("period", "month_start")
        .join(terms, "company_id")
        .withColumns({"fee": fee, "amount_due": col("spend") + fee})
        .drop("flat_rate", "percentage_of_click")
    )


def restate_click_fees(
    tracking: DataFrame, jobs: DataFrame, companies: DataFrame, history: DataFrame
) -> DataFrame:
    """Compare monthly percentage fees billed from the company table with those due per ``history``.

    A rate takes effect the day after it is entered; the company table's rate applies until the
    first one does. Rate changes and spend are pre-aggregated by day, so the window holds one row
    per company and day. Companies missing from the table had no statement, so they are marked as
    not billed and their full fee is still due.
    """
    percentage = null_or_nan_to_zero("percentage_of_click")
    billed_rate = zeroifnull("stated")
    effective_date = date_add(clock.date_from_epoch(unix_seconds("valid_from")), 1)
    rate_changes = history.groupBy(
        "company_id", effective_date.alias("event_date")
    ).agg(max_by(percentage, "valid_from").alias("agreed"))
    daily_charges = _aggregate_charges(col("event_date"), tracking, jobs)
    running_window = Window.partitionBy("company_id").orderBy("event_date")
    terms = companies.select(col("id").alias("company_id"), percentage.alias("stated"))
    return (
        daily_charges.withColumnRenamed("period", "event_date")
        .join(rate_changes, ["company_id", "event_date"], "full")
        .withColumn("agreed", last("agreed", ignorenulls=True).over(running_window))
        .filter(col("billed_clicks").isNotNull())
        .join(terms, "company_id", "left")
        .groupBy("company_id", _month_start().alias("month_start"))
        .agg(
            F.sum("spend").alias("spend"),
            bool_or(col("stated").isNotNull()).alias("was_billed"),
            F.sum(col("spend") * billed_rate / 100).alias("billed_fee"),
            F.sum(col("spend") * coalesce("agreed", billed_rate) / 100).alias(
                "due_fee"
            ),
        )
        .withColumn("adjustment", col("due_fee") - col("billed_fee"))
    )


def company_monthly_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly statements for every company with clicks."""
    return build_monthly_statements(
        *read_tables(spark, data_dir, "tracking", "job", "company")
    )


def fee_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly overcharges and undercharges based on each company's rate history."""
    tables = read_tables(spark, data_dir, "tracking", "job", "company")
    return restate_click_fees(*tables, company_history(spark, data_dir))


def _month_start() -> Column:
    return trunc("event_date", "month")


def _aggregate_charges(
    period: Column, tracking: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Aggregate billed clicks, waived duplicates and spend by company and event date ``period``."""
    return (
        funnel_events(tracking.dropna(subset="job_id"), CLICK)
        .groupBy("job_id", event_date(), lower("create_time"))
        .agg(F.min("bid").alias("charge"), count("*").alias("copies"))
        .groupBy("job_id", period.alias("period"))
        .agg(
            count("*").alias("billed_clicks"),
            F.sum(col("copies") - 1).alias("repeats_waived"),
            F.sum("charge").alias("spend"),
        )
        .join(get_job_owners(jobs), "job_id")
        .groupBy("company_id", "period")
        .agg(*sum_columns("billed_clicks", "repeats_waived", "spend"))
    )
