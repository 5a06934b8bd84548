"""Ingest the raw event stream into a validated, deduplicated event table."""

from __future__ import annotations

from contextlib import AbstractContextManager
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    every,
    isnotnull,
    isnull,
    lit,
    lower,
    timestamp_seconds,
    unix_seconds,
    when,
)

from clickledger import schemas
from clickledger.functions import clock
from clickledger.operators.events import event_date, decode_event_times
from clickledger.operators.upserts import filter_by_keys
from clickledger.sources.location import Location
from clickledger.sources.stored_table import CommitMetadata, StoredTable
from clickledger.streaming.job import StreamJob, TableUpdate
from clickledger.workspace import cached

# Skip the time-range filter in the duplicate lookup if a batch spans more dates than this.
_MAX_PUSHDOWN_RANGES = 32

CLEAN_EVENTS_SCHEMA = schemas.build_schema(
    create_time=schemas.STRING,
    event_time=schemas.TIMESTAMP,
    event_date=schemas.DATE,
    bid=schemas.DOUBLE,
    campaign_id=schemas.BIGINT,
    custom_track=schemas.STRING,
    group_id=schemas.BIGINT,
    job_id=schemas.BIGINT,
    publisher_id=schemas.BIGINT,
)


class IngestJob(StreamJob):
    """Appends decoded, deduplicated events, partitioned by event date; quarantines invalid keys.

    Rows that differ only in ``ts`` or key casing are duplicates. Duplicates share an event time,
    so looking up the key at that time detects a retry no matter how late it arrives.
    """

    def __init__(self, spark: SparkSession, source: Location, folder: str) -> None:
        super().__init__(spark, source, folder)
        self.events = self.table("events", CLEAN_EVENTS_SCHEMA, by_date="event_date")
        self.quarantine = self.table("quarantine", schemas.TRACKING)

    def rows(self) -> DataFrame:
        return self.tracking()

    def prepared(self, batch: DataFrame) -> AbstractContextManager[DataFrame]:
        """Read, validate and decode the batch once, and cache it for both tables.

        For valid rows, ``ts`` is replaced with the event time. Rows with an invalid key are left
        unchanged and have a null ``event_date``.
        """
        key = col("create_time")
        event_second = col("event_second")
        decoded_columns = {
            "create_time": when(event_second.isNull(), key).otherwise(lower(key)),
            "ts": coalesce(timestamp_seconds(event_second), "ts"),
            "event_date": event_date(),
        }
        events = decode_event_times(batch, keep_invalid=True)
        return cached(events.withColumns(decoded_columns).drop("event_second"))

    def updates(self) -> list[tuple[StoredTable, TableUpdate]]:
        return [(self.quarantine, self._set_aside), (self.events, self._append_unseen)]

    def result(self) -> DataFrame:
        return self.events.read()

    def _set_aside(
        self, quarantine: StoredTable, batch: DataFrame, metadata: CommitMetadata
    ) -> None:
        quarantine.append(batch.filter(isnull("event_date")), metadata)

    def _append_unseen(
        self, table: StoredTable, batch: DataFrame, metadata: CommitMetadata
    ) -> None:
        valid_df = batch.filter(isnotnull("event_date"))
        events = valid_df.withColumnRenamed("ts", "event_time").select(
            *CLEAN_EVENTS_SCHEMA.names
        )
        table.append(
            _deduplicate_new_events(events, _read_duplicate_candidates(table, events)),
            metadata,
        )


def _read_duplicate_candidates(table: StoredTable, events: DataFrame) -> DataFrame:
    """Read a superset of the stored duplicates of ``events``.

    Candidates are the rows in the batch's time ranges. If they outnumber the batch, they are also
    filtered by its keys, so the result scales with the batch size.
    """
    event_second = unix_seconds("event_time")
    range_aggs = F.min(event_second).alias("first"), F.max(event_second).alias("last")
    daily_stats = (
        events.groupBy("event_date")
        .agg(*range_aggs, count("*").alias("size"))
        .collect()
    )
    dates = [row.event_date for row in daily_stats]
    batch_size = sum(row.size for row in daily_stats)
    in_time_range = _time_range_predicate(daily_stats)

    def filter_by_batch_keys(existing: DataFrame) -> DataFrame:
        keys = events.select("event_time", "create_time")
        hour = clock.period_index(event_second, clock.HOUR)
        return filter_by_keys(existing.filter(in_time_range), keys, hour, batch_size)

    candidates = table.read(dates).filter(in_time_range)
    return (
        candidates
        if candidates.count() <= batch_size
        else table.read(dates, filter_by_batch_keys)
    )


def _deduplicate_new_events(events: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct ``events`` that are not in ``existing``, using a single shuffle."""
    combined = events.withColumn("is_new", lit(True)).unionByName(
        existing.withColumn("is_new", lit(False))
    )
    deduplicated = combined.groupBy(*events.columns).agg(
        every("is_new").alias("is_new")
    )
    return deduplicated.filter("is_new").drop("is_new")


def _time_range_predicate(daily_stats: list[Row]) -> Column:
    """Build a predicate on the batch's time range per date, so Parquet can skip row groups."""
    if not 0 < len(daily_stats) <= _MAX_PUSHDOWN_RANGES:
        return lit(True)
    ranges = [
        [timestamp_seconds(lit(bound)) for bound in (row.first, row.last)]
        for row in daily_stats
    ]
    return reduce(or_, [col("event_time").between(*bounds) for bounds in ranges])
