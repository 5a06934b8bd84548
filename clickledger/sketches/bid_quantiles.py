"""Approximate bid quantiles, computed with Greenwald-Khanna sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
)

from clickledger.operators.events import event_week, priced_clicks
from clickledger.sources.location import read_table

# The relative rank error is at most 1 / _ACCURACY.
_ACCURACY = 1_000


def estimate_weekly_bid_quantiles(
    tracking: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate bid percentiles per publisher and week. Each estimate is an observed bid."""
    bids = percentile_approx(
        "bid", [percentile / 100 for percentile in percentiles], _ACCURACY
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "bids"))
    return (
        priced_clicks(tracking)
        .groupBy("publisher_id", event_week())
        .agg(count("*").alias("priced_clicks"), bids.alias("bids"))
        .select("*", by_percentile.alias("percentile", "bid"))
        .select("publisher_id", "week_start", "percentile", "priced_clicks", "bid")
    )


def approx_bid_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th, 90th and 99th bid percentiles per publisher and week."""
    return estimate_weekly_bid_quantiles(read_table(spark, data_dir, "tracking"))
