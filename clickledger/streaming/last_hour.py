"""Per-publisher metrics over a one-hour sliding window, for the live dashboard."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    sequence,
    timestamp_seconds,
    unix_seconds,
)

from clickledger import schemas
from clickledger.functions import clock
from clickledger.functions.funnel import FUNNEL_COUNTS, click_spend, count_by_event_type
from clickledger.operators.events import funnel_events
from clickledger.operators.upserts import upsert
from clickledger.sources.location import Location
from clickledger.sources.stored_table import CommitMetadata, StoredTable
from clickledger.streaming.job import StreamJob, TableUpdate, make_sum_merge
from clickledger.workspace import cached

WINDOW_SECONDS = clock.HOUR
SLIDE_SECONDS = 5 * clock.MINUTE

PUBLISHER_WINDOWS_SCHEMA = schemas.build_schema(
    publisher_id=schemas.BIGINT,
    window_start=schemas.TIMESTAMP,
    **dict.fromkeys(FUNNEL_COUNTS, schemas.BIGINT),
    spend=schemas.DOUBLE,
)


class LastHourJob(StreamJob):
    """Maintains per-publisher totals over one-hour windows that slide every five minutes.

    Events are pre-aggregated into five-minute slots, so only the slot totals are exploded into
    their twelve overlapping windows.
    """

    def __init__(self, spark: SparkSession, source: Location, folder: str) -> None:
        super().__init__(spark, source, folder)
        start_date = clock.date_from_epoch(unix_seconds("window_start"))
        self.windows = self.table(
            "windows", PUBLISHER_WINDOWS_SCHEMA, by_date=start_date
        )

    def rows(self) -> DataFrame:
        slot = clock.period_index(col("event_second"), SLIDE_SECONDS).alias("slot")
        return funnel_events(self.tracking()).select(
            "publisher_id", slot, "custom_track", "bid"
        )

    def prepared(self, batch: DataFrame) -> AbstractContextManager[DataFrame]:
        return cached(
            batch.groupBy("publisher_id", "slot").agg(
                *count_by_event_type(), click_spend()
            )
        )

    def updates(self) -> list[tuple[StoredTable, TableUpdate]]:
        return [(self.windows, self._add)]

    def result(self) -> DataFrame:
        return self.windows.read()

    def _add(
        self, windows: StoredTable, slot_totals: DataFrame, metadata: CommitMetadata
    ) -> None:
        start_slots = sequence(
            col("slot") - (WINDOW_SECONDS // SLIDE_SECONDS - 1), "slot"
        )
        changes = (
            slot_totals.withColumn("first_slot", explode(start_slots))
            .withColumn(
                "window_start", timestamp_seconds(col("first_slot") * SLIDE_SECONDS)
            )
            .select(*PUBLISHER_WINDOWS_SCHEMA.names)
        )
        key_columns = ["publisher_id", "window_start"]
        hour = clock.period_index(unix_seconds("window_start"), clock.HOUR)
        upsert(
            windows, changes, key_columns, make_sum_merge(*key_columns), hour, metadata
        )
