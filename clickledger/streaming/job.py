"""Base class for streaming jobs, providing triggers and exactly-once micro-batch processing.

Events can arrive days late and none may be lost. A watermark would drop them, and without one
Spark's state store would grow unbounded, so state lives in date-partitioned stored tables. A batch
reads only the partitions it affects, and shuffles and writes only the rows it changes.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import AbstractContextManager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clickledger import schemas
from clickledger.functions.numbers import sum_columns
from clickledger.sources.location import Location
from clickledger.sources.stored_table import CommitMetadata, StoredTable
from clickledger.workspace import cached

TRIGGER_INTERVAL = "5 minutes"

# Applies one prepared batch to a table, in a single commit with the given metadata.
TableUpdate = Callable[[StoredTable, Any, CommitMetadata], object]


def make_sum_merge(*key_columns: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Build a merge function for ``upsert`` that sums all non-key columns."""

    def merge(existing: DataFrame, changes: DataFrame) -> DataFrame:
        value_columns = [name for name in existing.columns if name not in key_columns]
        return (
            existing.unionByName(changes)
            .groupBy(*key_columns)
            .agg(*sum_columns(*value_columns))
        )

    return merge


class StreamJob(ABC):
    """Applies each batch to stored tables under ``folder``, and resumes from its checkpoint there.

    Every table commits the batch ID together with its rows. When Spark replays a batch after a
    failure, it is applied only to the tables that have not yet committed it.
    """

    def __init__(self, spark: SparkSession, source: Location, folder: str) -> None:
        self.spark = spark
        self.source = source
        self.folder = folder

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return the input stream with row-level filters and projections for source pushdown."""

    @abstractmethod
    def updates(self) -> list[tuple[StoredTable, TableUpdate]]:
        """Return (table, update function) pairs in commit order."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def prepared(self, batch: DataFrame) -> AbstractContextManager[Any]:
        """Prepare the batch for the table updates and cache it while they run."""
        return cached(batch)

    def tracking(self) -> DataFrame:
        """Read the source as a stream of raw events."""
        return self.source.read_stream(self.spark, schemas.TRACKING)

    def table(
        self, name: str, schema: StructType, by_date: Column | str | None = None
    ) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}", schema, by_date)

    def start(self, interval: str | None = TRIGGER_INTERVAL) -> StreamingQuery:
        """Trigger every ``interval`` or, if it is ``None``, run until available input is consumed."""
        for table, _ in self.updates():
            table.create_if_absent()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.rows().writeStream.foreachBatch(self.apply).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.folder}/progress").start()

    def catch_up(self) -> None:
        """Consume the available input and stop."""
        query = self.start(interval=None)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def finish(self) -> None:
        """Consume the remaining input at the end of the stream."""
        self.catch_up()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with self.prepared(batch) as prepared_batch:
            for table, update in self.updates():
                snapshot = table.pinned()
                last_batch_id = snapshot.mark("batch", -1)
                if last_batch_id > batch_id:
                    raise RuntimeError(
                        f"{snapshot.path} is ahead of the stream's saved progress"
                    )
                if last_batch_id < batch_id:
                    update(snapshot, prepared_batch, {"batch": batch_id})
