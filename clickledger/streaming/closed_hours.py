"""Publish each hour's final metrics once, for append-only consumers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, timestamp_seconds

from clickledger import schemas
from clickledger.functions import clock
from clickledger.operators.events import MAX_TIMESTAMP, event_hour, funnel_events
from clickledger.operators.hourly import (
    reaggregate_metrics,
    fact_hour,
    aggregate_hourly_metrics,
)
from clickledger.sources.location import Location
from clickledger.sources.stored_table import CommitMetadata, StoredTable
from clickledger.streaming.job import StreamJob, TableUpdate

# Sentinel epoch hours that bound every timestamp an event key can encode.
_MAX_HOUR = clock.to_epoch_seconds(MAX_TIMESTAMP) // clock.HOUR
_MIN_HOUR = -_MAX_HOUR


class ClosedHoursJob(StreamJob):
    """Appends an hour's metrics once they are final, then evicts the hour from state.

    An event is on time if its write time is within ``tolerance_seconds`` of its event time. When
    delivered in ``ts`` order, it lags the latest on-time event by at most twice the tolerance, so
    an hour closes after that delay. Events outside the tolerance go to a side table, as do
    out-of-order events whose hour has closed. Every event is therefore published or diverted.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Location,
        folder: str,
        tolerance_seconds: int = clock.HOUR,
    ) -> None:
        super().__init__(spark, source, folder)
        self.tolerance_seconds = tolerance_seconds
        self._diverted = self.table("diverted", schemas.TRACKING)
        self._published = self.table("hours", schemas.HOURLY_METRICS)
        self._open = self.table("open_hours", schemas.HOURLY_METRICS)

    def rows(self) -> DataFrame:
        return funnel_events(self.tracking())

    def updates(self) -> list[tuple[StoredTable, TableUpdate]]:
        """Return the updates with open hours last, so a replayed batch sees the same state."""
        return [
            (self._diverted, self._divert),
            (self._published, self._publish),
            (self._open, self._keep_open),
        ]

    def finish(self) -> None:
        """Consume the remaining input and publish the open hours. Later events are diverted."""
        self.catch_up()
        published = self._published.pinned()
        metadata = {"first_open_hour": _MAX_HOUR}
        if _get_first_open_hour(published) < _MAX_HOUR:
            published.append(self._open.read(), metadata)
        self._open.replace(self._open.read().limit(0), metadata)

    def result(self) -> DataFrame:
        return self._published.read()

    def diverted(self) -> DataFrame:
        """Return the events that arrived too late or too early to be aggregated."""
        return self._diverted.read()

    def _counts(self) -> Column:
        earliest = timestamp_seconds(col("event_second") - self.tolerance_seconds)
        latest = timestamp_seconds(col("event_second") + self.tolerance_seconds)
        is_on_time = col("ts").between(earliest, latest).eqNullSafe(True)
        return is_on_time & (event_hour() >= self._open_before_batch())

    def _open_before_batch(self) -> int:
        is_finished = _get_first_open_hour(self._published) == _MAX_HOUR
        return _MAX_HOUR if is_finished else _get_first_open_hour(self._open)

    def _totals(self, events: DataFrame) -> DataFrame:
        open_metrics = self._open.read().filter(
            fact_hour() >= self._open_before_batch()
        )
        return reaggregate_metrics(
            open_metrics.unionByName(
                aggregate_hourly_metrics(events.filter(self._counts()))
            )
        )

    def _divert(
        self, table: StoredTable, events: DataFrame, metadata: CommitMetadata
    ) -> None:
        table.append(events.filter(~self._counts()), metadata)

    def _publish(
        self, table: StoredTable, events: DataFrame, metadata: CommitMetadata
    ) -> None:
        watermark_hour = clock.period_index(
            F.max("event_second") - 2 * self.tolerance_seconds, clock.HOUR
        )
        accepted_events = events.filter(self._counts())
        (first_open_hour,) = accepted_events.agg(
            greatest(watermark_hour, lit(self._open_before_batch()))
        ).first()
        closed_metrics = self._totals(events).filter(fact_hour() < first_open_hour)
        table.append(closed_metrics, {**metadata, "first_open_hour": first_open_hour})

    def _keep_open(
        self, table: StoredTable, events: DataFrame, metadata: CommitMetadata
    ) -> None:
        first_open_hour = _get_first_open_hour(self._published)
        open_metrics = self._totals(events).filter(fact_hour() >= first_open_hour)
        table.replace(open_metrics, {**metadata, "first_open_hour": first_open_hour})


def _get_first_open_hour(table: StoredTable) -> int:
    return table.mark("first_open_hour", _MIN_HOUR)
