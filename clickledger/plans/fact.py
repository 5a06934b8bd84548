"""The hourly fact and its per-type metric tables, computed from the full event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickledger import schemas
from clickledger.functions.funnel import CLICK, CONVERSION, QUALIFIED, UNQUALIFIED
from clickledger.operators.events import KeyValidationReport
from clickledger.operators.hourly import (
    build_fact,
    merge_metric_tables,
    build_metric_table,
    build_metric_tables,
)
from clickledger.plans.lookups import CompanyFiles, read_owners
from clickledger.sources.location import Location, read_table, table_location


def build_fact_from_sources(
    spark: SparkSession,
    tracking: Location,
    owners: Location | CompanyFiles,
    *,
    strict: bool = False,
    report: KeyValidationReport | None = None,
) -> DataFrame:
    """Build the hourly fact with each job's owning company, from tables in any format.

    ``report`` receives the number of rows with an invalid ``create_time`` once the fact has been
    computed. With ``strict``, the first such row fails the job instead.
    """
    events = tracking.read(spark, schemas.TRACKING)
    return build_fact(events, read_owners(spark, owners), strict=strict, report=report)


def build_fact_with_company_files(tracking: DataFrame, company_path: str) -> DataFrame:
    """Build the hourly fact using the legacy lookup, with company ids from CSV exports."""
    return build_fact(
        tracking, read_owners(tracking.sparkSession, CompanyFiles(company_path))
    )


def hourly_fact(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    report: KeyValidationReport | None = None,
) -> DataFrame:
    """Compute hourly spend, mean bid and funnel counts per job, publisher, campaign and group.

    The invalid key count is published to ``report`` and to the session's query listeners.
    """
    tracking = table_location(data_dir, "tracking")
    jobs = table_location(data_dir, "job")
    return build_fact_from_sources(
        spark, tracking, jobs, strict=strict, report=report or KeyValidationReport()
    )


def hourly_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend, clicks and mean bid for every fact key that has clicks."""
    return build_metric_table(read_table(spark, data_dir, "tracking"), CLICK)


def hourly_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conversions for every fact key that has any."""
    return build_metric_table(read_table(spark, data_dir, "tracking"), CONVERSION)


def hourly_qualified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count qualified applications for every fact key that has any."""
    return build_metric_table(read_table(spark, data_dir, "tracking"), QUALIFIED)


def hourly_unqualified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unqualified applications for every fact key that has any."""
    return build_metric_table(read_table(spark, data_dir, "tracking"), UNQUALIFIED)


def merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the four hourly metric tables, with nulls where an hour has no events of a type."""
    return merge_metric_tables(
        build_metric_tables(read_table(spark, data_dir, "tracking")).values()
    )
