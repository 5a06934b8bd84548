"""Incremental refresh of a stored hourly fact. Cost scales with the new rows, not the history.

A run reads the log from its cursor on, a filter that can be pushed down to the source, and merges
those events into their fact keys. Late-arriving events therefore correct past hours, and no other
row is rewritten.

Write timestamps have one-second precision, so more rows can still arrive within the cursor's own
second. Each run snapshots the rows it read in that second. The next run rereads the second and
counts only the rows beyond the snapshot. Fact, cursor and snapshot are committed atomically, and
the commit fails if another run has committed since this one read its cursor.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_seconds, unix_micros

from clickledger import defaults, schemas
from clickledger.functions import clock
from clickledger.operators.dimensions import get_job_owners
from clickledger.operators.events import (
    INITIAL_CURSOR,
    funnel_events,
    get_default_cutoff,
    filter_by_write_time,
)
from clickledger.operators.hourly import (
    FACT_KEY,
    add_to_fact,
    fact_hour,
    aggregate_hourly_metrics,
)
from clickledger.operators.upserts import upsert
from clickledger.sources.declared import create_empty_df
from clickledger.sources.location import read_tables
from clickledger.sources.stored_table import CommitMetadata, StoredTable
from clickledger.workspace import cached, materialize, make_unique_path, scratch_folder

log = logging.getLogger(__name__)


def open_fact_store(spark: SparkSession, path: str) -> StoredTable:
    """Open an hourly fact table partitioned by date, with one row per key."""
    return StoredTable(spark, path, schemas.HOURLY_FACT, by_date="Date")


def add_metrics(
    store: StoredTable, metrics: DataFrame, jobs: DataFrame, metadata: CommitMetadata
) -> set[date]:
    """Add hourly metrics to the stored fact, writing only affected keys, and return their dates."""
    merge_fn = partial(add_to_fact, owners=get_job_owners(jobs))
    return upsert(store, metrics, FACT_KEY, merge_fn, fact_hour(), metadata)


def refresh_fact(
    store: StoredTable,
    tracking: DataFrame,
    jobs: DataFrame,
    until: datetime | None = None,
) -> set[date]:
    """Merge events written since the stored cursor into the fact, and return the changed dates.

    The log is scanned once, through ``until`` or the default cutoff.
    """
    store = store.pinned()
    cursor = clock.utc(store.mark("cursor", INITIAL_CURSOR))
    snapshot = _read_boundary_snapshot(store, store.mark("cursor_rows")).filter(
        _in_second_of(cursor)
    )
    pending = filter_by_write_time(
        tracking, until=until or get_default_cutoff()
    ).filter(~_before_second_of(cursor))
    with scratch_folder(store.spark, "unread") as scratch_dir:
        batch = materialize(pending, scratch_dir)
        max_ts_micros, row_count = batch.agg(
            unix_micros(F.max("ts")), count("*")
        ).first()
        if not row_count or (
            max_ts_micros <= clock.to_epoch_micros(cursor)
            and row_count <= snapshot.count()
        ):
            return set()

        metadata = snapshot_cursor_boundary(
            store, batch, clock.from_micros(max_ts_micros)
        )
        new_boundary_rows = batch.filter(_in_second_of(cursor)).exceptAll(snapshot)
        new_rows = batch.filter(~_in_second_of(cursor)).unionByName(new_boundary_rows)
        with cached(aggregate_hourly_metrics(funnel_events(new_rows))) as metrics:
            dates = add_metrics(store, metrics, jobs, metadata)
    log.info(
        "Refreshed %d dates of %s through %s",
        len(dates),
        store.path,
        metadata["cursor"],
    )
    return dates


def snapshot_cursor_boundary(
    store: StoredTable, processed: DataFrame, cursor: datetime
) -> CommitMetadata:
    """Snapshot the ``processed`` rows in the cursor's second, and return the commit metadata."""
    snapshot_name = f"cursor_rows/{uuid.uuid4().hex}"
    processed.filter(_in_second_of(cursor)).write.parquet(
        f"{store.path}/{snapshot_name}"
    )
    return {"cursor": cursor.isoformat(), "cursor_rows": snapshot_name}


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = defaults.REFRESH_CUTOFFS,
) -> DataFrame:
    """Refresh a new fact store from the log once per cutoff, and return its contents."""
    tracking, jobs = read_tables(spark, data_dir, "tracking", "job")
    store = open_fact_store(spark, make_unique_path(spark, "hourly-fact"))
    for until in cutoffs:
        refresh_fact(store, tracking, jobs, until)
    return store.read()


def _read_boundary_snapshot(store: StoredTable, snapshot_name: str | None) -> DataFrame:
    if snapshot_name is None:
        return create_empty_df(store.spark, schemas.TRACKING)
    return store.spark.read.schema(schemas.TRACKING).parquet(
        f"{store.path}/{snapshot_name}"
    )


def _before_second_of(timestamp: datetime) -> Column:
    return col("ts") < timestamp_seconds(lit(clock.to_epoch_seconds(timestamp)))


def _in_second_of(timestamp: datetime) -> Column:
    next_second = timestamp_seconds(lit(clock.to_epoch_seconds(timestamp) + 1))
    return ~_before_second_of(timestamp) & (col("ts") < next_second)
