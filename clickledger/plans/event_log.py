"""Queries on the raw event log: incremental extraction, event time decoding and freshness."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    lower,
    struct,
    timestamp_seconds,
    unix_seconds,
)

from clickledger import defaults
from clickledger.functions import clock
from clickledger.functions.timeuuid import ticks_to_epoch_seconds, uuid_to_ticks
from clickledger.operators.event_times import (
    build_event_time_lookup,
    with_event_time,
    with_time_from_lookup,
)
from clickledger.operators.events import (
    INITIAL_CURSOR,
    fill_unknowns,
    decode_event_times,
    filter_by_write_time,
)
from clickledger.operators.upserts import filter_by_keys
from clickledger.sources.location import read_table
from clickledger.workspace import materialize


def scan_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full event log with the eight columns of its declared schema."""
    return read_table(spark, data_dir, "tracking")


def extract_new_events(
    spark: SparkSession, data_dir: str, cursor: datetime = defaults.CURSOR
) -> DataFrame:
    """Return raw rows written strictly after ``cursor``, pushing the filter down to the source."""
    return filter_by_write_time(scan_tracking(spark, data_dir), cursor)


def event_time_from_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event with the time decoded from its UUID key in place of the write time."""
    return with_event_time(scan_tracking(spark, data_dir))


def join_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join events with valid keys to a lookup table of decoded event times."""
    tracking = scan_tracking(spark, data_dir)
    return with_time_from_lookup(tracking, build_event_time_lookup(tracking))


def latest_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's latest event time as a string, or the initial cursor if it has none."""
    latest = coalesce(
        F.max("event_second"), lit(clock.to_epoch_seconds(INITIAL_CURSOR))
    )
    events = decode_event_times(scan_tracking(spark, data_dir))
    return events.agg(clock.format_timestamp(latest).alias("latest_time"))


def newest_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event's key and time. Each task keeps one row, avoiding a global sort."""
    events = decode_event_times(scan_tracking(spark, data_dir)).select(
        _event_sort_key().alias("newest")
    )
    return events.orderBy(desc("newest")).limit(1).select(*_key_and_time())


def get_latest_event_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's latest event and its idle time as of the last event in the log."""
    events = fill_unknowns(decode_event_times(scan_tracking(spark, data_dir)))
    event_ticks = events.select(
        "job_id", "create_time", uuid_to_ticks(col("create_time")).alias("ticks")
    )
    # A numeric max needs no sort, so compute it first and compare keys only to break ties.
    max_ticks = materialize(
        event_ticks.groupBy("job_id").agg(F.max("ticks").alias("ticks"))
    )
    candidates = filter_by_keys(event_ticks, max_ticks, col("job_id"))
    per_job = candidates.groupBy("job_id").agg(F.max(_event_sort_key()).alias("newest"))
    latest = materialize(per_job.select("job_id", *_key_and_time()))
    event_second = unix_seconds("event_time")
    return latest.withColumn(
        "idle_seconds", latest.agg(F.max(event_second)).scalar() - event_second
    )


def _event_sort_key() -> Column:
    """Build a sort key on full-precision event time, since UUID strings do not sort by time."""
    key = col("create_time")
    return struct(uuid_to_ticks(key).alias("ticks"), lower(key).alias("key"))


def _key_and_time() -> list[Column]:
    return [
        col("newest.key").alias("create_time"),
        timestamp_seconds(ticks_to_epoch_seconds(col("newest.ticks"))).alias(
            "event_time"
        ),
    ]
