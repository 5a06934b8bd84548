"""Price and attribution reports per placement (one job shown on one publisher)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    lag,
    last,
    lead,
    lower,
    min_by,
    struct,
    timestamp_seconds,
    when,
)

from clickledger.functions import clock
from clickledger.functions.funnel import CLICK, CONVERSION, is_event_type
from clickledger.operators.events import (
    PLACEMENT_KEY,
    event_hour,
    funnel_events,
    has_placement,
    priced_clicks,
)
from clickledger.sources.location import read_table


def build_price_periods(tracking: DataFrame) -> DataFrame:
    """Collapse each placement's hourly prices into periods of constant price.

    The hourly price is the most frequent bid (lowest on ties), so outlier bids do not end a
    period. Each window partition holds one row per hour, regardless of event volume.
    """
    grouped_bids = priced_clicks(tracking.filter(has_placement())).groupBy(
        *PLACEMENT_KEY, event_hour(), "bid"
    )
    hourly_prices = (
        grouped_bids.count()
        .groupBy(*PLACEMENT_KEY, "event_hour")
        .agg(
            min_by("bid", struct(-col("count"), "bid")).alias("price"),
            F.sum("count").alias("clicks"),
        )
    )
    placement_window = Window.partitionBy(*PLACEMENT_KEY).orderBy("event_hour")
    price_changed = ~col("price").eqNullSafe(col("price_before"))
    hour_start = timestamp_seconds(col("event_hour") * clock.HOUR)
    return (
        hourly_prices.withColumn("price_before", lag("price").over(placement_window))
        .withColumn("period", count_if(price_changed).over(placement_window))
        .groupBy(*PLACEMENT_KEY, "period")
        .agg(
            F.min(hour_start).alias("first_hour"),
            F.max(hour_start).alias("last_hour"),
            F.min("price").alias("price"),
            min_by("price_before", "event_hour").alias("previous_price"),
            F.sum("clicks").alias("clicks"),
        )
        .drop("period")
    )


def attribute_last_click(
    tracking: DataFrame, lookback_seconds: int = clock.DAY
) -> DataFrame:
    """Attribute each conversion to its placement's latest click within the lookback, if any.

    Events are pre-aggregated by second and bucketed into periods of ``lookback_seconds``. Each
    period needs only its own rows and the previous period's last click, so the lookback length
    bounds the size of each window partition.
    """
    placement_events = tracking.filter(has_placement())
    event_second = col("event_second")
    event_key = lower("create_time")
    click = when(
        is_event_type(CLICK),
        struct(event_second.alias("second"), event_key.alias("key"), "bid"),
    )
    events_by_second = (
        funnel_events(placement_events, CLICK, CONVERSION)
        .groupBy(*PLACEMENT_KEY, event_second.alias("second"))
        .agg(
            F.max(click).alias("click"),
            bool_or(is_event_type(CONVERSION)).alias("converted"),
        )
        .withColumn("period", clock.period_index(col("second"), lookback_seconds))
    )
    period_window = Window.partitionBy(*PLACEMENT_KEY, "period").orderBy("second")
    latest_click = last("click", ignorenulls=True).over(period_window)
    # Keep conversions (offset 0) and carry each period's last row into the next period (offset 1).
    period_offsets = array(when(col("converted"), 0), when(col("closes"), 1))
    delay = col("second") - col("click.second")
    attributed_clicks = (
        events_by_second.withColumns(
            {
                "click": latest_click,
                "closes": lead("second").over(period_window).isNull(),
            }
        )
        .withColumn("ahead", explode(period_offsets))
        .dropna(subset="ahead")
        .withColumn("period", col("period") + col("ahead"))
        .withColumn("click", latest_click)
        .filter((col("ahead") == 0) & (delay <= lookback_seconds))
        .select(*PLACEMENT_KEY, "second", "click")
    )
    conversions = funnel_events(placement_events, CONVERSION).select(
        *PLACEMENT_KEY, event_key.alias("conversion_key"), event_second.alias("second")
    )
    return (
        conversions.distinct()
        .join(attributed_clicks, [*PLACEMENT_KEY, "second"], "left")
        .select(
            *PLACEMENT_KEY,
            "conversion_key",
            timestamp_seconds("second").alias("conversion_time"),
            col("click.key").alias("click_key"),
            col("click.bid").alias("click_bid"),
            delay.alias("delay_seconds"),
        )
    )


def bid_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each placement's price history from its clicks."""
    return build_price_periods(read_table(spark, data_dir, "tracking"))


def conversion_last_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each conversion to the latest click in the preceding 24 hours."""
    return attribute_last_click(read_table(spark, data_dir, "tracking"))
