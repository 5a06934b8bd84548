"""Score each placement and hour for bot traffic, so that invalid spend can be disputed.

There are no training labels, so the score sums five signals on the log-odds scale. Each signal is
reported alongside the score, because a dispute needs supporting evidence:

* ``crowding``: the mean number of clicks in a click's minute, relative to that expected under
  uniform arrivals. It stays near 1 for human traffic at any volume.
* ``steady_minutes``: the number of minutes whose click count is unusually close to the previous
  minute's. This detects bots that run long enough to spread their clicks across the whole hour.
* ``surge``: the hour's clicks relative to the geometric mean of the placement's other hours.
* ``expected_conversions`` versus ``conversions``: bots click but rarely apply.
* ``off_price_share``: the share of clicks priced outside the publisher's bid limits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log,
    sqrt,
    timestamp_seconds,
    try_divide,
    when,
    zeroifnull,
)

from clickledger.functions import clock
from clickledger.functions.funnel import (
    CLICK,
    CONVERSION,
    click_spend,
    is_event_type,
    count_by_event_type,
)
from clickledger.functions.numbers import clamp, sum_columns
from clickledger.operators.dimensions import get_bid_limits, normalize_bid_limits
from clickledger.operators.events import PLACEMENT_KEY, funnel_events, has_placement
from clickledger.operators.joins import broadcast_if_small, join_aggregate
from clickledger.sources.location import read_tables
from clickledger.workspace import materialize

_BASE_LOG_ODDS = -7.0
_CONCENTRATION_WEIGHT = 2.5
_PRICE_WEIGHT = 1.0

# Bots are assumed to convert at this fraction of the publisher's baseline rate.
_BOT_CONVERSION_FACTOR = 0.1

# Some jobs simply convert poorly, so a lack of conversions alone must not outweigh the base odds.
_FUNNEL_LIMIT = 5.0

# Two consecutive minutes with enough clicks are steady if their counts differ by at most this many
# standard deviations. The probabilities approximate how often that happens for humans and bots.
_BUSY_PAIR_CLICKS = 4
_REGULARITY_DEVIATIONS = 0.2
_STEADY_IF_HUMAN, _STEADY_IF_ROBOT = 0.25, 0.8
_REGULARITY_LIMIT = 10.0

# Legitimate traffic can spike too, so only surges above this factor count, and the term is capped.
_BASELINE_SURGE = 8.0
_SURGE_LIMIT = 3.0


def compute_fraud_scores(
    tracking: DataFrame, publishers: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Compute the signals and a ``fraud_score`` from 0 to 1 per placement and hour with clicks.

    Hours scoring at least ``threshold`` are flagged as suspect, and the share of their spend not
    explained by conversions is disputed.
    """
    features = materialize(_build_hourly_features(tracking, publishers))
    baseline_rate = (F.sum("conversions") + 0.5) / (F.sum("clicks") + 5)
    publisher_rates = features.groupBy("publisher_id").agg(
        baseline_rate.alias("usual_rate")
    )
    expected_same_minute = 1 + (col("clicks") - 1) / 60
    active_hours = features.filter("clicks > 0")
    log_clicks = log("clicks")
    placement_totals = active_hours.groupBy(*PLACEMENT_KEY).agg(
        F.sum(log_clicks).alias("volume"), count("*").alias("hours")
    )
    baseline_log_clicks = try_divide(col("volume") - log_clicks, col("hours") - 1)
    signals = join_aggregate(
        join_aggregate(active_hours, placement_totals, PLACEMENT_KEY),
        publisher_rates,
        "publisher_id",
    ).select(
        *PLACEMENT_KEY,
        "hour_start",
        "clicks",
        "spend",
        "conversions",
        (col("clicks") * col("usual_rate")).alias("expected_conversions"),
        (col("same_minute") / col("clicks") / expected_same_minute).alias("crowding"),
        "steady_minutes",
        "unsteady_minutes",
        exp(zeroifnull(log_clicks - baseline_log_clicks)).alias("surge"),
        (col("off_price") / col("clicks")).alias("off_price_share"),
    )
    unexplained_share = clamp(
        1 - col("conversions") / col("expected_conversions"), 0.0, 1.0
    )
    disputed = when(col("is_suspect"), greatest("spend", lit(0.0)) * unexplained_share)
    return (
        signals.withColumn("fraud_score", 1 / (1 + exp(-_log_odds())))
        .withColumn("is_suspect", col("fraud_score") >= threshold)
        .withColumn("disputed_spend", disputed.otherwise(0.0))
    )


def detect_click_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud score and disputed spend for each job, publisher and hour."""
    return compute_fraud_scores(
        *read_tables(spark, data_dir, "tracking", "master_publisher")
    )


def _build_hourly_features(tracking: DataFrame, publishers: DataFrame) -> DataFrame:
    """Aggregate events by placement and hour, deriving timing features from per-minute counts."""
    is_out_of_range = (col("bid") < col("min_bid")) | (col("bid") > col("max_bid"))
    hour_start = timestamp_seconds(clock.period_index(col("minute"), 60) * clock.HOUR)
    hour_window = Window.partitionBy(*PLACEMENT_KEY, "hour_start").orderBy("minute")
    prev_clicks = F.sum("clicks").over(hour_window.rangeBetween(-1, -1))
    pair_clicks = col("clicks") + prev_clicks
    is_close = F.abs(col("clicks") - prev_clicks) <= _REGULARITY_DEVIATIONS * sqrt(
        pair_clicks
    )
    bid_limits = broadcast_if_small(normalize_bid_limits(get_bid_limits(publishers)))
    return (
        funnel_events(tracking.filter(has_placement()), CLICK, CONVERSION)
        .join(bid_limits, "publisher_id", "left")
        .groupBy(
            *PLACEMENT_KEY,
            clock.period_index(col("event_second"), clock.MINUTE).alias("minute"),
        )
        .agg(
            *count_by_event_type(CLICK, CONVERSION),
            click_spend(),
            count_if(is_event_type(CLICK) & (col("bid") != 0) & is_out_of_range).alias(
                "off_price"
            ),
        )
        .withColumn("hour_start", hour_start)
        .withColumn("is_steady", when(pair_clicks >= _BUSY_PAIR_CLICKS, is_close))
        .groupBy(*PLACEMENT_KEY, "hour_start")
        .agg(
            *sum_columns("clicks", "spend", "off_price"),
            F.sum("conversion").alias("conversions"),
            F.sum(col("clicks") ** 2).alias("same_minute"),
            count_if("is_steady").alias("steady_minutes"),
            count_if(~col("is_steady")).alias("unsteady_minutes"),
        )
    )


def _log_odds() -> Column:
    """Sum the signals as log-odds. The funnel and regularity terms are log-likelihood ratios."""
    expected_shortfall = col("expected_conversions") * (1 - _BOT_CONVERSION_FACTOR)
    funnel_llr = expected_shortfall + col("conversions") * math.log(
        _BOT_CONVERSION_FACTOR
    )
    steady_llr = col("steady_minutes") * math.log(_STEADY_IF_ROBOT / _STEADY_IF_HUMAN)
    unsteady_llr = col("unsteady_minutes") * math.log(
        (1 - _STEADY_IF_ROBOT) / (1 - _STEADY_IF_HUMAN)
    )
    return (
        _BASE_LOG_ODDS
        + clamp(steady_llr + unsteady_llr, 0.0, _REGULARITY_LIMIT)
        + clamp(log(col("surge") / _BASELINE_SURGE), 0.0, _SURGE_LIMIT)
        + _CONCENTRATION_WEIGHT * log("crowding")
        + clamp(funnel_llr, -_FUNNEL_LIMIT, _FUNNEL_LIMIT)
        + _PRICE_WEIGHT * col("off_price_share")
    )
