"""Detect bursts of rapid clicks on a placement and report their spend."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)

from clickledger import schemas
from clickledger.functions import clock
from clickledger.functions.funnel import CLICK
from clickledger.operators.events import (
    PLACEMENT_KEY,
    event_date,
    funnel_events,
    has_placement,
)
from clickledger.operators.intervals import merge_intervals
from clickledger.operators.joins import counted
from clickledger.operators.upserts import filter_by_keys
from clickledger.sources.location import Location
from clickledger.sources.stored_table import CommitMetadata, Transform, StoredTable
from clickledger.streaming.job import StreamJob, TableUpdate

MAX_GAP_SECONDS = 10
MIN_BURST_CLICKS = 20

BURSTS_SCHEMA = schemas.build_schema(
    job_id=schemas.BIGINT,
    publisher_id=schemas.BIGINT,
    first_click=schemas.TIMESTAMP,
    last_click=schemas.TIMESTAMP,
    clicks=schemas.BIGINT,
    spend=schemas.DOUBLE,
)

_SESSIONS_SCHEMA = schemas.build_schema(
    job_id=schemas.BIGINT,
    publisher_id=schemas.BIGINT,
    first=schemas.BIGINT,
    last=schemas.BIGINT,
    clicks=schemas.BIGINT,
    spend=schemas.DOUBLE,
)


class ClickBurstJob(StreamJob):
    """Tracks bursts: sessions of at least 20 clicks with gaps of at most 10 seconds.

    Shorter sessions are stored too, because a late click may merge two of them. Sessions are
    partitioned by date, except for the few near midnight that a click on another date could extend.
    Those go in the null-date partition, which every batch reads. A batch updates only the sessions
    near its own clicks.
    """

    def __init__(self, spark: SparkSession, source: Location, folder: str) -> None:
        super().__init__(spark, source, folder)
        burst_date = _session_partition_date(
            unix_seconds("first_click"), unix_seconds("last_click")
        )
        self.runs = self.table(
            "runs",
            _SESSIONS_SCHEMA,
            by_date=_session_partition_date(col("first"), col("last")),
        )
        self.bursts = self.table("bursts", BURSTS_SCHEMA, by_date=burst_date)

    def rows(self) -> DataFrame:
        clicks = funnel_events(self.tracking().filter(has_placement()), CLICK)
        return clicks.select(*PLACEMENT_KEY, "event_second", "bid")

    def updates(self) -> list[tuple[StoredTable, TableUpdate]]:
        return [(self.runs, self._extend_runs), (self.bursts, self._publish_bursts)]

    def result(self) -> DataFrame:
        return self.bursts.read()

    def _extend_runs(
        self, sessions: StoredTable, clicks: DataFrame, metadata: CommitMetadata
    ) -> None:
        clicks_per_second = (
            clicks.groupBy(*PLACEMENT_KEY, col("event_second").alias("first"))
            .agg(count("*").alias("clicks"), F.sum("bid").alias("spend"))
            .withColumn("last", col("first"))
        )

        def merge_sessions(nearby_sessions: DataFrame) -> DataFrame:
            intervals = nearby_sessions.unionByName(clicks_per_second)
            return merge_intervals(
                intervals, PLACEMENT_KEY, ["clicks", "spend"], MAX_GAP_SECONDS
            )

        filter_nearby = _nearby_sessions_filter(clicks, col("first"), col("last"))
        sessions.revise(
            _get_affected_partitions(clicks), filter_nearby, merge_sessions, metadata
        )

    def _publish_bursts(
        self, bursts: StoredTable, clicks: DataFrame, metadata: CommitMetadata
    ) -> None:
        """Propagate the batch's changes for sessions that meet the burst threshold."""
        revision = self.runs.last_revision()
        if revision is None:
            self._publish_after_compaction(bursts, clicks, metadata)
            return
        stale_keys = _sessions_to_bursts(
            _filter_burst_sessions(revision.retired)
        ).select(*PLACEMENT_KEY, "first_click")
        new_bursts = _sessions_to_bursts(_filter_burst_sessions(revision.added))

        def filter_stale(existing: DataFrame) -> DataFrame:
            hour = clock.period_index(unix_seconds("first_click"), clock.HOUR)
            return filter_by_keys(existing, stale_keys, hour)

        bursts.revise(
            revision.retired_dates, filter_stale, lambda _: new_bursts, metadata
        )

    def _publish_after_compaction(
        self, bursts: StoredTable, clicks: DataFrame, metadata: CommitMetadata
    ) -> None:
        """Recompute bursts near the batch's clicks when its revision has been compacted away."""
        dates = _get_affected_partitions(clicks)
        filter_nearby = _nearby_sessions_filter(clicks, col("first"), col("last"))
        new_bursts = _sessions_to_bursts(
            self.runs.read(
                dates, lambda sessions: filter_nearby(_filter_burst_sessions(sessions))
            )
        )
        filter_stale = _nearby_sessions_filter(
            clicks, unix_seconds("first_click"), unix_seconds("last_click")
        )
        bursts.revise(dates, filter_stale, lambda _: new_bursts, metadata)


def _filter_burst_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.filter(col("clicks") >= MIN_BURST_CLICKS)


def _sessions_to_bursts(sessions: DataFrame) -> DataFrame:
    return sessions.withColumns(
        {f"{bound}_click": timestamp_seconds(bound) for bound in ("first", "last")}
    )


def _nearby_sessions_filter(clicks: DataFrame, start: Column, end: Column) -> Transform:
    """Build a filter for the sessions that ``clicks`` could affect.

    A session matches if it is within ``MAX_GAP_SECONDS`` of a minute in which its placement has
    new clicks.
    """

    def to_minute(second: Column) -> Column:
        return clock.period_index(second, clock.MINUTE)

    click_keys = clicks.select(
        *PLACEMENT_KEY, to_minute(col("event_second")).alias("minute")
    ).distinct()
    minute_range = sequence(
        to_minute(start - MAX_GAP_SECONDS), to_minute(end + MAX_GAP_SECONDS)
    )

    def filter_sessions(sessions: DataFrame) -> DataFrame:
        session_minutes = sessions.withColumn("minute", explode(minute_range))
        hour = clock.period_index(col("minute"), 60)
        return (
            filter_by_keys(session_minutes, click_keys, hour, counted(click_keys))
            .drop("minute")
            .distinct()
        )

    return filter_sessions


def _session_partition_date(start: Column, end: Column) -> Column:
    """Return the only date whose clicks can extend a session, or null if there are several."""
    earliest_date = clock.date_from_epoch(start - MAX_GAP_SECONDS)
    return when(
        earliest_date == clock.date_from_epoch(end + MAX_GAP_SECONDS), earliest_date
    )


def _get_affected_partitions(clicks: DataFrame) -> set[date | None]:
    return {None, *(day for (day,) in clicks.select(event_date()).distinct().collect())}
