"""Lookups and key lists derived from the dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_extract, when

from clickledger.functions.numbers import nan_to_null


def build_job_lookup(jobs: DataFrame) -> DataFrame:
    """Select the job table's keys, using the same column names as events."""
    return jobs.select(
        col("id").alias("job_id"), "campaign_id", "group_id", "company_id"
    )


def get_job_owners(jobs: DataFrame) -> DataFrame:
    """Return the company that owns each job."""
    return build_job_lookup(jobs).select("job_id", "company_id")


def get_legacy_job_owners(companies: DataFrame) -> DataFrame:
    """Return the legacy lookup, which maps each job to the company with the same id.

    This reproduces figures staged under that rule; use :func:`get_job_owners` for the actual owner.
    ``id`` may be raw CSV text, in which case only plain digits are accepted, optionally quoted.
    """
    digits = regexp_extract(col("id").cast("string"), r'\A("?)([0-9]+)\1\z', 2)
    ids = (
        companies.select(digits.try_cast("bigint").alias("job_id")).dropna().distinct()
    )
    return ids.withColumn("company_id", col("job_id"))


def get_publisher_ids(publishers: DataFrame) -> DataFrame:
    """Return the distinct publisher ids, including inactive publishers."""
    return publishers.select(col("id").alias("publisher_id")).dropna().distinct()


def get_jobs_with_group(jobs: DataFrame) -> DataFrame:
    """Return the jobs that belong to a group. Each group appears once per job."""
    return (
        build_job_lookup(jobs)
        .filter(col("group_id").isNotNull())
        .select("job_id", "group_id")
    )


def get_bid_limits(publishers: DataFrame) -> DataFrame:
    """Return each publisher's minimum bid, maximum bid and CPC increment; null where not set."""
    limits = [
        nan_to_null(name).alias(name)
        for name in ("min_bid", "max_bid", "cpc_increment")
    ]
    return publishers.select(col("id").alias("publisher_id"), *limits)


def normalize_bid_limits(limits: DataFrame) -> DataFrame:
    """Swap ``min_bid`` and ``max_bid`` where the minimum exceeds the maximum."""
    is_inverted = col("min_bid") > col("max_bid")
    return limits.withColumns(
        {
            "min_bid": when(is_inverted, col("max_bid")).otherwise(col("min_bid")),
            "max_bid": when(is_inverted, col("min_bid")).otherwise(col("max_bid")),
        }
    )


def get_group_budgets(groups: DataFrame) -> DataFrame:
    """Return each job group's total ``budget``; null where not set."""
    return groups.select(
        col("id").alias("group_id"), nan_to_null("budget_group").alias("budget")
    )
