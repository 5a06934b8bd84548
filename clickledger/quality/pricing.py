"""Validate click prices against each publisher's bid limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from clickledger.functions.funnel import CLICK
from clickledger.operators.dimensions import get_bid_limits
from clickledger.operators.events import funnel_events
from clickledger.operators.joins import broadcast_if_small
from clickledger.sources.location import read_tables


def find_bid_limit_violations(tracking: DataFrame, publishers: DataFrame) -> DataFrame:
    """Return placements with click bids outside the publisher's limits, and the amount overpaid."""
    is_below_min = col("bid") < col("min_bid")
    is_above_max = col("bid") > col("max_bid")
    overpayment = when(is_above_max, col("bid") - col("max_bid")).otherwise(0.0)
    return (
        funnel_events(tracking.dropna(subset=["bid", "publisher_id"]), CLICK)
        .join(broadcast_if_small(get_bid_limits(publishers)), "publisher_id")
        .groupBy("publisher_id", "job_id")
        .agg(
            count("*").alias("priced_clicks"),
            count_if(is_below_min).alias("below_min"),
            count_if(is_above_max).alias("above_max"),
            F.sum(overpayment).alias("overpaid"),
        )
        .filter("below_min > 0 OR above_max > 0")
    )


def bid_limit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report jobs whose click prices violate a publisher's bid limits."""
    return find_bid_limit_violations(
        *read_tables(spark, data_dir, "tracking", "master_publisher")
    )
