"""Incrementally update the hourly fact table from the event stream."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from clickledger import schemas
from clickledger.operators.events import funnel_events
from clickledger.operators.hourly import aggregate_hourly_metrics
from clickledger.plans.refresh import add_metrics, open_fact_store
from clickledger.sources.location import Location
from clickledger.sources.stored_table import CommitMetadata, StoredTable
from clickledger.streaming.job import StreamJob, TableUpdate
from clickledger.workspace import cached


class HourlyFactJob(StreamJob):
    """Merges each batch into the fact table. Events update their event-time hour, however late.

    The job table is reloaded for every batch, so new jobs map to their company without a restart.
    """

    def __init__(
        self, spark: SparkSession, source: Location, folder: str, jobs: Location
    ) -> None:
        super().__init__(spark, source, folder)
        self.jobs = jobs
        self.fact = open_fact_store(spark, f"{folder}/fact")

    def rows(self) -> DataFrame:
        return funnel_events(self.tracking()).drop("create_time", "ts")

    def prepared(self, batch: DataFrame) -> AbstractContextManager[DataFrame]:
        return cached(aggregate_hourly_metrics(batch))

    def updates(self) -> list[tuple[StoredTable, TableUpdate]]:
        return [(self.fact, self._count)]

    def result(self) -> DataFrame:
        return self.fact.read()

    def _count(
        self, fact: StoredTable, metrics: DataFrame, metadata: CommitMetadata
    ) -> None:
        add_metrics(fact, metrics, self.jobs.read(self.spark, schemas.JOB), metadata)
