"""Timeliness checks: ingestion lag, the impact of late events on scheduling, and feed outages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    pmod,
    row_number,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from clickledger.functions import clock
from clickledger.functions.funnel import FUNNEL_TYPES, click_spend, is_event_type
from clickledger.functions.timeuuid import uuid_to_epoch_seconds
from clickledger.operators.events import (
    EVENT_ID_COLUMNS,
    event_date,
    event_hour,
    fill_unknowns,
    funnel_events,
    has_valid_key,
    decode_event_times,
    filter_by_write_time,
)
from clickledger.operators.running import running_sum, with_running_aggregates
from clickledger.sources.location import read_table
from clickledger.workspace import materialize


def compute_run_workloads(
    tracking: DataFrame, interval_seconds: int = 5 * clock.MINUTE
) -> DataFrame:
    """Count the rows each scheduled run reads and the fact keys it affects or reprocesses.

    A row is assigned to the first run at or after its ``ts``. The log is pre-aggregated to one
    row per run and fact key, so each window partition holds at most one row per run.
    """
    interval_micros = lit(interval_seconds * 1_000_000)
    write_micros = unix_micros("ts")
    event_second = when(has_valid_key(), uuid_to_epoch_seconds(col("create_time")))
    affected_hour = when(
        is_event_type(*FUNNEL_TYPES), clock.period_index(col("second"), clock.HOUR)
    )
    run_key_stats = (
        fill_unknowns(filter_by_write_time(tracking))
        .withColumn("second", event_second)
        .groupBy(
            timestamp_micros(write_micros + pmod(-write_micros, interval_micros)).alias(
                "run_time"
            ),
            *EVENT_ID_COLUMNS,
            affected_hour.alias("hour"),
        )
        .agg(
            count("*").alias("rows"),
            count_if(col("second").isNull()).alias("invalid"),
            F.max("ts").alias("last_ts"),
        )
    )
    run_rank = row_number().over(
        Window.partitionBy(*EVENT_ID_COLUMNS, "hour").orderBy("run_time")
    )
    return (
        run_key_stats.withColumn("visit", run_rank)
        .groupBy("run_time")
        .agg(
            F.sum("rows").alias("rows_read"),
            F.sum("invalid").alias("invalid_rows"),
            count("hour").alias("keys_touched"),
            count(when(col("visit") > 1, col("hour"))).alias("keys_reopened"),
            count_distinct(clock.period_index(col("hour"), 24)).alias("dates_touched"),
            F.max("last_ts").alias("next_cursor"),
        )
    )


def compute_daily_lag_percentiles(
    tracking: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact daily percentiles of the lag, in seconds, from event time to write time.

    Percentiles come from cumulative counts per distinct lag, so no task sorts a full day of events.
    """
    lag = (unix_seconds("ts") - col("event_second")).alias("lag")
    events = decode_event_times(filter_by_write_time(tracking))
    histogram = materialize(events.groupBy(event_date(), lag).count())
    daily_counts = histogram.groupBy("event_date").agg(
        F.sum("count").alias("event_count")
    )
    cumulative = with_running_aggregates(
        histogram,
        {"at_or_below": running_sum(col("count"))},
        keys=["event_date"],
        order=["lag"],
        slice_by=clock.period_index(col("lag"), clock.DAY),
    )

    def lag_percentile(percentile: int) -> Column:
        meets_threshold = col("at_or_below") * 100 >= col("event_count") * percentile
        return F.min(when(meets_threshold, col("lag"))).alias(f"p{percentile}_lag")

    return (
        cumulative.join(daily_counts, "event_date")
        .groupBy("event_date", "event_count")
        .agg(
            F.sum(when(col("lag") < 0, col("count")).otherwise(0)).alias(
                "early_events"
            ),
            *map(lag_percentile, percentiles),
            F.max("lag").alias("max_lag"),
        )
    )


def compute_late_event_loss(
    tracking: DataFrame, delay_minutes: Sequence[int] = (0, 5, 60, 360, 1440)
) -> DataFrame:
    """Compute the events and spend lost per publisher if hourly windows close after each delay.

    Events are counted once, under the longest delay they exceed; only those totals are exploded.
    """

    def delay_if_exceeded(minutes: int) -> Column:
        deadline = (col("event_hour") + 1) * clock.HOUR + minutes * clock.MINUTE
        return when(col("ts") > timestamp_seconds(deadline), minutes)

    max_exceeded_delay = coalesce(
        *map(delay_if_exceeded, sorted(delay_minutes, reverse=True))
    )
    is_late = col("longest_missed") >= col("delay_minutes")
    return (
        funnel_events(filter_by_write_time(tracking))
        .select("*", event_hour())
        .groupBy("publisher_id", max_exceeded_delay.alias("longest_missed"))
        .agg(count("*").alias("events"), click_spend())
        .withColumn("delay_minutes", explode(lit(list(delay_minutes))))
        .groupBy("publisher_id", "delay_minutes")
        .agg(
            F.sum("events").alias("event_count"),
            F.sum(when(is_late, col("events")).otherwise(0)).alias("late_events"),
            F.sum(when(is_late, col("spend")).otherwise(0.0)).alias("late_spend"),
        )
        .withColumn("late_share", col("late_events") / col("event_count"))
    )


def find_feed_gaps(tracking: DataFrame, min_seconds: int = 3 * clock.HOUR) -> DataFrame:
    """Find publisher feed gaps of at least ``min_seconds`` and count other feeds' events in each.

    Such a gap cannot fit inside one time bucket of that length, so only each bucket's first and
    last events are needed. A publisher has no events in its own gap, so the other feeds' count is
    the difference between two running totals over all feeds, which avoids a range join.
    """
    event_second = col("event_second")
    events = decode_event_times(tracking.filter(col("publisher_id") != 0))
    counts_per_second = materialize(
        events.groupBy("publisher_id", event_second).count()
    )

    buckets = counts_per_second.groupBy(
        "publisher_id", clock.period_index(event_second, min_seconds)
    ).agg(F.min(event_second).alias("resumed"), F.max(event_second).alias("last"))
    gap_start = F.lag("last").over(
        Window.partitionBy("publisher_id").orderBy("resumed")
    )
    gap_seconds = col("resumed") - col("stopped")
    gaps = buckets.withColumn("stopped", gap_start).filter(gap_seconds >= min_seconds)

    running_totals = with_running_aggregates(
        counts_per_second.groupBy(event_second).agg(F.sum("count").alias("events")),
        {"so_far": running_sum(col("events"))},
        keys=[],
        order=[event_second],
        slice_by=clock.period_index(event_second, clock.DAY),
    )
    total_before_gap_end = when(
        event_second == col("resumed"), col("so_far") - col("events")
    )
    return (
        gaps.withColumn("event_second", explode(array("stopped", "resumed")))
        .join(running_totals, "event_second")
        .groupBy(
            "publisher_id",
            timestamp_seconds("stopped").alias("silent_from"),
            timestamp_seconds("resumed").alias("silent_until"),
            gap_seconds.alias("silent_seconds"),
        )
        .agg(
            F.sum(total_before_gap_end.otherwise(-col("so_far"))).alias("other_events")
        )
    )


def scheduled_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the workload of each five-minute run, for capacity planning."""
    return compute_run_workloads(read_table(spark, data_dir, "tracking"))


def ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily percentiles of the lag between event time and write time."""
    return compute_daily_lag_percentiles(read_table(spark, data_dir, "tracking"))


def late_event_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each publisher would lose if hourly windows closed after a fixed delay."""
    return compute_late_event_loss(read_table(spark, data_dir, "tracking"))


def publisher_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps of three hours or more in each publisher's feed."""
    return find_feed_gaps(read_table(spark, data_dir, "tracking"))
