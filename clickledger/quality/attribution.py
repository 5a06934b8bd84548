"""Checks for traffic that cannot be attributed to a job, a company or a stored application."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    nullifzero,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from clickledger import schemas
from clickledger.functions import clock
from clickledger.functions.funnel import CONVERSION, click_spend
from clickledger.operators.dimensions import build_job_lookup
from clickledger.operators.events import (
    EVENT_ID_COLUMNS,
    PLACEMENT_KEY,
    event_date,
    funnel_events,
)
from clickledger.sources.location import read_table, read_tables

# For each table, its foreign key columns and the dimension that each one references.
FOREIGN_KEYS = {
    "tracking": {
        "job_id": "job",
        "publisher_id": "master_publisher",
        "group_id": "job_group",
    },
    "job_application": {"job_id": "job", "publisher_id": "master_publisher"},
    "job": {"group_id": "job_group", "company_id": "company"},
}
DIMENSIONS = sorted(
    {name for columns in FOREIGN_KEYS.values() for name in columns.values()}
)


def find_orphan_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return foreign key values missing from their dimension, with the row count for each.

    Null and 0 mean no reference. Each table is read once and counted per id before a single join.
    """

    def unpivot_foreign_keys(table: str) -> DataFrame:
        key_structs = [
            struct(
                lit(f"{table}.{column}").alias("source_column"),
                lit(dimension).alias("dimension"),
                col(column).alias("id"),
            )
            for column, dimension in FOREIGN_KEYS[table].items()
        ]
        return tables[table].select(inline(array(*key_structs))).filter(col("id") != 0)

    def select_dimension_ids(dimension: str) -> DataFrame:
        return tables[dimension].select(lit(dimension).alias("dimension"), "id")

    return (
        reduce(DataFrame.union, map(unpivot_foreign_keys, FOREIGN_KEYS))
        .groupBy("source_column", "dimension", "id")
        .agg(count("*").alias("row_count"))
        .join(
            reduce(DataFrame.union, map(select_dimension_ids, DIMENSIONS)),
            ["dimension", "id"],
            "left_anti",
        )
        .select("source_column", col("id").alias("missing_id"), "row_count")
    )


def summarize_daily_attribution_gaps(tracking: DataFrame, jobs: DataFrame) -> DataFrame:
    """Summarize events with a missing job or wrong ids, and unbilled spend, by day and publisher."""
    traffic = (
        funnel_events(tracking)
        .groupBy(event_date(), *EVENT_ID_COLUMNS)
        .agg(count("*").alias("events"), click_spend())
    )
    valid_jobs = jobs.filter(col("id") != 0).select(
        col("id").alias("job_id"),
        zeroifnull("campaign_id").alias("job_campaign_id"),
        zeroifnull("group_id").alias("job_group_id"),
        "company_id",
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    has_job_id = col("job_id") != 0
    return (
        traffic.join(valid_jobs, "job_id", "left")
        .groupBy("event_date", "publisher_id")
        .agg(
            F.sum("events").alias("event_count"),
            sum_if("events", ~has_job_id).alias("no_job"),
            sum_if("events", has_job_id & col("job_group_id").isNull()).alias(
                "unknown_job"
            ),
            sum_if("events", expr("campaign_id != job_campaign_id")).alias(
                "wrong_campaign"
            ),
            sum_if("events", expr("group_id != job_group_id")).alias("wrong_group"),
            sum_if("spend", col("company_id").isNull()).alias("unbilled_spend"),
        )
    )


def likely_job_rows(
    tracking: DataFrame, jobs: DataFrame, groups: DataFrame
) -> DataFrame:
    """Infer a dimension row for each job that has traffic but is missing from the job table.

    Uses the most frequent (campaign, group) pair in the job's events, ignoring events with neither
    id. Ties are broken by fewest unknown ids, then by lowest ids. ``agreement`` is the selected
    pair's share of the events considered. The company comes from the group, falling back to the
    campaign's owner if it has exactly one.
    """
    unknown_id_count = sum(
        (col(name) == 0).cast("int") for name in ("campaign_id", "group_id")
    )
    has_known_id = unknown_id_count < 2
    frequency = when(has_known_id, col("events"))
    top_pair = F.min(
        when(
            has_known_id,
            struct(-frequency, unknown_id_count, "campaign_id", "group_id"),
        )
    )
    inferred_jobs = (
        funnel_events(tracking.filter(col("job_id") != 0))
        .groupBy("job_id", "campaign_id", "group_id")
        .agg(count("*").alias("events"), click_spend())
        .join(build_job_lookup(jobs), "job_id", "left_anti")
        .groupBy("job_id")
        .agg(
            nullifzero(top_pair["campaign_id"]).alias("campaign_id"),
            nullifzero(top_pair["group_id"]).alias("group_id"),
            F.sum("events").alias("event_count"),
            (F.max(frequency) / F.sum(frequency)).alias("agreement"),
            F.sum("spend").alias("spend"),
        )
    )
    group_owners = groups.select(col("id").alias("group_id"), "company_id")
    unique_owner = when(F.min("company_id") == F.max("company_id"), F.min("company_id"))
    campaign_owners = jobs.groupBy("campaign_id").agg(
        unique_owner.alias("campaign_owner")
    )
    return (
        inferred_jobs.join(group_owners, "group_id", "left")
        .join(campaign_owners, "campaign_id", "left")
        .withColumn("company_id", coalesce("company_id", "campaign_owner"))
        .select(*schemas.JOB_LOOKUP.names, "event_count", "agreement", "spend")
    )


def reconcile_conversions(tracking: DataFrame, applications: DataFrame) -> DataFrame:
    """Compare tracked conversions with stored applications per job, publisher and day."""
    tracked = funnel_events(tracking, CONVERSION).select(
        *PLACEMENT_KEY, event_date(), lit(True).alias("is_tracked")
    )
    created_on = clock.date_from_epoch(unix_seconds("created_date"))
    stored = applications.dropna(subset="created_date").select(
        *PLACEMENT_KEY, created_on, lit(False)
    )
    return (
        tracked.union(stored.fillna(0, subset=list(PLACEMENT_KEY)))
        .groupBy(*PLACEMENT_KEY, "event_date")
        .agg(
            count_if("is_tracked").alias("conversions"),
            count_if(~col("is_tracked")).alias("applications"),
        )
        .withColumn("difference", col("conversions") - col("applications"))
    )


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign keys in events, applications and jobs that have no matching dimension row."""
    table_names = {*FOREIGN_KEYS, *DIMENSIONS}
    return find_orphan_keys(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def attribution_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report misattributed and unbillable traffic per publisher and day."""
    return summarize_daily_attribution_gaps(
        *read_tables(spark, data_dir, "tracking", "job")
    )


def infer_missing_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the owner of each deleted job that still has traffic, so its spend can be billed."""
    return likely_job_rows(
        *read_tables(spark, data_dir, "tracking", "job", "job_group")
    )


def applications_vs_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile tracked conversions with the application table."""
    return reconcile_conversions(
        *read_tables(spark, data_dir, "tracking", "job_application")
    )
