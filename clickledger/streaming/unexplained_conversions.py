"""Flag conversions with no recent click, which may indicate broken tracking or false reporting."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    lower,
    timestamp_seconds,
    unix_seconds,
    when,
)

from clickledger import schemas
from clickledger.functions import clock
from clickledger.functions.funnel import CLICK, CONVERSION, is_event_type
from clickledger.operators.events import PLACEMENT_KEY, funnel_events, has_placement
from clickledger.operators.joins import counted, join_aggregate
from clickledger.operators.upserts import filter_by_keys
from clickledger.sources.location import Location
from clickledger.sources.stored_table import CommitMetadata, Transform, StoredTable
from clickledger.streaming.job import StreamJob, TableUpdate

LOOKBACK_SECONDS = 30 * clock.MINUTE

FLAGGED_CONVERSIONS_SCHEMA = schemas.build_schema(
    job_id=schemas.BIGINT,
    publisher_id=schemas.BIGINT,
    conversion_key=schemas.STRING,
    conversion_time=schemas.TIMESTAMP,
)

_CLICK_SPANS_SCHEMA = schemas.build_schema(
    job_id=schemas.BIGINT,
    publisher_id=schemas.BIGINT,
    first=schemas.BIGINT,
    last=schemas.BIGINT,
)


class UnattributedConversionJob(StreamJob):
    """Flags conversions with no click on the same placement in the preceding 30 minutes.

    A late-arriving click clears the flag. Time is bucketed into periods as long as the lookback
    window. Only each period's first and last clicks are stored, because attribution depends only on
    the first click in the conversion's period and the last click in the previous one.
    """

    def __init__(self, spark: SparkSession, source: Location, folder: str) -> None:
        super().__init__(spark, source, folder)
        conversion_date = clock.date_from_epoch(unix_seconds("conversion_time"))
        self.flagged = self.table(
            "flagged", FLAGGED_CONVERSIONS_SCHEMA, by_date=conversion_date
        )
        self.clicks = self.table(
            "click_spans",
            _CLICK_SPANS_SCHEMA,
            by_date=clock.date_from_epoch(col("first")),
        )

    def rows(self) -> DataFrame:
        events = funnel_events(
            self.tracking().filter(has_placement()), CLICK, CONVERSION
        )
        key = when(is_event_type(CONVERSION), lower("create_time"))
        return events.select(
            *PLACEMENT_KEY, "event_second", key.alias("conversion_key")
        )

    def updates(self) -> list[tuple[StoredTable, TableUpdate]]:
        return [(self.clicks, self._remember_clicks), (self.flagged, self._judge)]

    def result(self) -> DataFrame:
        return self.flagged.read()

    def _remember_clicks(
        self, clicks: StoredTable, events: DataFrame, metadata: CommitMetadata
    ) -> None:
        event_second = col("event_second")
        click_spans = (
            events.filter(col("conversion_key").isNull())
            .groupBy(*PLACEMENT_KEY, clock.period_index(event_second, LOOKBACK_SECONDS))
            .agg(F.min(event_second).alias("first"), F.max(event_second).alias("last"))
        )
        clicks.append(click_spans, metadata)

    def _judge(
        self, flagged: StoredTable, events: DataFrame, metadata: CommitMetadata
    ) -> None:
        """Check attribution for new conversions, and recheck flagged ones near a new click."""
        timestamped = events.withColumn(
            "conversion_time", timestamp_seconds("event_second")
        )
        batch_dates = set(flagged.rows_per_date(timestamped))
        affected_dates = batch_dates | {day + timedelta(days=1) for day in batch_dates}
        new_conversions = timestamped.select(*FLAGGED_CONVERSIONS_SCHEMA.names).dropna(
            subset="conversion_key"
        )
        conversion_second = unix_seconds("conversion_time")

        def recompute_flags(affected_conversions: DataFrame) -> DataFrame:
            conversions = affected_conversions.unionByName(new_conversions).distinct()
            filter_spans = _period_offset_filter(
                conversions, conversion_second, [-1, 0], col("first")
            )
            click_spans = self.clicks.read(
                affected_dates | {day - timedelta(days=1) for day in batch_dates},
                filter_spans,
            )
            return _find_unattributed_conversions(conversions, click_spans)

        filter_affected = _period_offset_filter(
            events, col("event_second"), [0, 1], conversion_second
        )
        flagged.revise(affected_dates, filter_affected, recompute_flags, metadata)


def _period_offset_filter(
    events: DataFrame, event_second: Column, offsets: list[int], stored_second: Column
) -> Transform:
    """Build a filter for stored rows at period ``offsets`` from an event on the same placement."""
    period = clock.period_index(event_second, LOOKBACK_SECONDS)
    target_period = explode(array(*[period + offset for offset in offsets])).alias(
        "period"
    )
    lookup_keys = events.select(*PLACEMENT_KEY, target_period).distinct()
    key_count = counted(lookup_keys)

    def filter_by_period(existing: DataFrame) -> DataFrame:
        with_period = existing.withColumn(
            "period", clock.period_index(stored_second, LOOKBACK_SECONDS)
        )
        return filter_by_keys(with_period, lookup_keys, col("period"), key_count).drop(
            "period"
        )

    return filter_by_period


def _find_unattributed_conversions(
    conversions: DataFrame, click_spans: DataFrame
) -> DataFrame:
    """Return the conversions outside the attribution window of every click on their placement."""
    is_next_period = col("periods_ahead") == 1
    period = clock.period_index(col("first"), LOOKBACK_SECONDS) + col("periods_ahead")
    coverage = (
        click_spans.withColumn("periods_ahead", explode(lit([0, 1])))
        .groupBy(*PLACEMENT_KEY, period.alias("period"))
        .agg(
            F.max(when(is_next_period, col("last") + LOOKBACK_SECONDS)).alias(
                "covered_until"
            ),
            F.min(when(~is_next_period, col("first"))).alias("covered_from"),
        )
    )
    conversion_second = unix_seconds("conversion_time")
    is_attributed = (conversion_second <= col("covered_until")) | (
        conversion_second >= col("covered_from")
    )
    with_period = conversions.withColumn(
        "period", clock.period_index(conversion_second, LOOKBACK_SECONDS)
    )
    joined = join_aggregate(with_period, coverage, [*PLACEMENT_KEY, "period"], "left")
    return joined.filter(~is_attributed.eqNullSafe(True))
