"""Reconcile the warehouse table with the event log and validate its invariants."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, struct, when

from clickledger.operators.dimensions import get_job_owners
from clickledger.operators.events import event_date, funnel_events
from clickledger.operators.hourly import aggregate_hourly_metrics
from clickledger.operators.joins import join_lookup, join_aggregate
from clickledger.operators.warehouse_layout import (
    SPEND_TOLERANCE,
    WAREHOUSE_KEY,
    WAREHOUSE_COLUMN_MAPPING,
    has_valid_hour,
    natural_key,
    has_spend_mismatch,
)
from clickledger.sources.location import read_tables
from clickledger.workspace import materialize


def reconcile_with_log(tracking: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Compare log and warehouse clicks, conversions and spend per hourly key on shared dates.

    Events on other dates are filtered out at read time, before any shuffle.
    """
    rows_with_time = warehouse.dropna(subset=["dates", "hours"]).fillna(0)
    events = funnel_events(tracking).filter(
        event_date().isin(_collect_distinct_dates(rows_with_time))
    )
    metrics = aggregate_hourly_metrics(events).withColumnsRenamed(
        WAREHOUSE_COLUMN_MAPPING
    )
    log_totals = materialize(
        metrics.select(
            *WAREHOUSE_KEY,
            col("clicks").alias("log_clicks"),
            col("conversion").alias("log_conversion"),
            col("spend_hour").alias("log_spend"),
        )
    )
    warehouse_totals = (
        rows_with_time.filter(col("dates").isin(_collect_distinct_dates(log_totals)))
        .groupBy(*WAREHOUSE_KEY)
        .agg(
            F.sum("clicks").alias("warehouse_clicks"),
            F.sum("conversion").alias("warehouse_conversion"),
            F.sum("spend_hour").alias("warehouse_spend"),
        )
    )
    totals_match = (
        (col("log_clicks") == col("warehouse_clicks"))
        & (col("log_conversion") == col("warehouse_conversion"))
        & (F.abs(col("log_spend") - col("warehouse_spend")) < SPEND_TOLERANCE)
    )
    status = (
        when(col("warehouse_clicks").isNull(), "missing")
        .when(col("log_clicks").isNull(), "extra")
        .when(totals_match, "equal")
        .otherwise("different")
    )
    return log_totals.join(warehouse_totals, list(WAREHOUSE_KEY), "full").select(
        *WAREHOUSE_KEY,
        "log_clicks",
        "warehouse_clicks",
        "log_conversion",
        "warehouse_conversion",
        "log_spend",
        "warehouse_spend",
        status.alias("status"),
    )


def _collect_distinct_dates(df: DataFrame) -> list[date]:
    """Collect the distinct dates to the driver; their low cardinality makes this safe."""
    return [day for (day,) in df.select("dates").distinct().collect()]


def find_rule_violations(warehouse: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return one row per warehouse row and violated rule.

    The rules require a valid date and hour, no later row with the same key, spend equal to clicks
    times mean bid, and a ``company_id`` that matches the job's owner.
    """
    row_keys = warehouse.dropna(subset=["dates", "hours"]).select(
        "id", natural_key().alias("key")
    )
    latest_ids = row_keys.groupBy("key").agg(
        F.max("id").alias("newest_id"), count("*").alias("copies")
    )
    superseded = join_aggregate(
        row_keys, latest_ids.filter("copies > 1"), "key"
    ).filter("id < newest_id")

    owners = get_job_owners(jobs).select("job_id", struct("company_id").alias("job"))
    company_matches = col("company_id").eqNullSafe(col("job.company_id"))
    rules = {
        "bad_time": ~has_valid_hour(),
        "spend_mismatch": has_spend_mismatch(),
        "wrong_company": col("job").isNotNull() & ~company_matches,
    }
    violated_rules = array(
        *[when(is_violated, name) for name, is_violated in rules.items()]
    )
    return (
        join_lookup(warehouse, owners, "job_id")
        .select("id", explode(violated_rules).alias("rule_name"))
        .dropna(subset="rule_name")
        .union(superseded.select("id", lit("superseded")))
    )


def reconcile_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing, extra and mismatched warehouse hours against the raw event log."""
    return reconcile_with_log(
        *read_tables(spark, data_dir, "tracking", "warehouse_events")
    )


def check_warehouse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report warehouse rows that violate an invariant of the hourly fact."""
    return find_rule_violations(
        *read_tables(spark, data_dir, "warehouse_events", "job")
    )
