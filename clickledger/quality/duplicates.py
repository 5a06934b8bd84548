"""Measure how much duplicates and retries inflate the hourly fact, which is not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, when

from clickledger.functions.funnel import CLICK, CONVERSION, click_cost, is_event_type
from clickledger.operators.events import event_date, funnel_events
from clickledger.sources.location import read_table


def summarize_daily_duplicates(tracking: DataFrame) -> DataFrame:
    """Summarize duplicate events, and spend before and after deduplication, by day and publisher.

    Rows with the same publisher, event type and case-insensitive key count as one event at their
    lowest bid.
    """
    duplicate_count = col("copies") - 1
    return (
        funnel_events(tracking)
        .groupBy(event_date(), "publisher_id", "custom_track", lower("create_time"))
        .agg(
            count("*").alias("copies"),
            F.sum(click_cost()).alias("counted"),
            F.min(click_cost()).alias("once"),
        )
        .groupBy("event_date", "publisher_id")
        .agg(
            F.sum("copies").alias("event_count"),
            F.sum(duplicate_count).alias("repeated_events"),
            F.sum(when(is_event_type(CLICK), duplicate_count).otherwise(0)).alias(
                "repeated_clicks"
            ),
            F.sum(when(is_event_type(CONVERSION), duplicate_count).otherwise(0)).alias(
                "repeated_conversions"
            ),
            F.sum("counted").alias("spend"),
            F.sum("once").alias("spend_without_repeats"),
        )
    )


def duplicate_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate events in each publisher's feed and their impact on reported spend."""
    return summarize_daily_duplicates(read_table(spark, data_dir, "tracking"))
