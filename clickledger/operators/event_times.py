"""Decode timestamps from time-based UUID event keys, and generate new keys from timestamps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_seconds, when, xxhash64

from clickledger.functions import clock, timeuuid
from clickledger.operators.events import has_valid_key, decode_event_times
from clickledger.operators.joins import join_salted

_DETAIL_COLUMNS = (
    "bid",
    "job_id",
    "campaign_id",
    "custom_track",
    "group_id",
    "publisher_id",
)


def with_event_time(tracking: DataFrame) -> DataFrame:
    """Replace ``ts`` with the time decoded from the key, and add its string form, date and hour.

    No rows are dropped. All four values are null where the key is invalid.
    """
    decoded = when(has_valid_key(), timeuuid.uuid_to_epoch_seconds(col("create_time")))
    epoch_seconds = col("event_second")
    return tracking.withColumn("event_second", decoded).select(
        "create_time",
        timestamp_seconds(epoch_seconds).alias("ts"),
        clock.format_timestamp(epoch_seconds).alias("ts_text"),
        *_DETAIL_COLUMNS,
        clock.date_from_epoch(epoch_seconds).alias("Date"),
        clock.hour_from_epoch(epoch_seconds).alias("Hour"),
    )


def build_event_time_lookup(tracking: DataFrame) -> DataFrame:
    """Return one row per distinct valid ``create_time``, with its decoded timestamp as ``ts``."""
    keys = decode_event_times(tracking).select("create_time").distinct()
    return keys.withColumn(
        "ts", timestamp_seconds(timeuuid.uuid_to_epoch_seconds(col("create_time")))
    )


def with_time_from_lookup(tracking: DataFrame, lookup: DataFrame) -> DataFrame:
    """Replace ``ts`` from a lookup that is unique on ``create_time``, dropping unmatched rows."""
    joined = join_salted(
        tracking.drop("ts"), lookup.select("create_time", "ts"), "create_time"
    )
    return joined.select("create_time", "ts", *_DETAIL_COLUMNS)


def with_time_uuid(df: DataFrame, time_column: str, id_column: str) -> DataFrame:
    """Add ``create_time``, a time-based UUID built from the row's timestamp and unique id.

    The key depends only on its row, so it is deterministic across runs. An id that fits the suffix
    bits is embedded directly. Any other id is hashed into a disjoint range.
    """
    row_id = col(id_column)
    top_bit = 1 << (timeuuid.SUFFIX_BITS - 1)
    hashed_id = xxhash64(row_id).bitwiseOR(top_bit)
    suffix = when(row_id.between(0, top_bit - 1), row_id).otherwise(hashed_id)
    ticks = timeuuid.timestamp_to_ticks(col(time_column))
    return df.withColumn("create_time", timeuuid.build_time_uuid(ticks, suffix))


def with_write_time(df: DataFrame, write_time: datetime | None = None) -> DataFrame:
    """Set ``ts`` on every row to ``write_time``, which defaults to the current second."""
    return df.withColumn(
        "ts", clock.timestamp_literal(write_time or clock.current_second())
    )
