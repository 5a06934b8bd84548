"""The end-to-end scheduled pipeline: generate events, then extract, aggregate, stage and load."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clickledger import defaults, schemas
from clickledger.functions import clock
from clickledger.operators.events import INITIAL_CURSOR
from clickledger.plans.etl import RunManifest, load_run, stage_run
from clickledger.plans.generation import generate_events
from clickledger.plans.lookups import PUBLISHER_IDS, read_owners
from clickledger.sources.location import Location, read_table, table_location
from clickledger.sources.stored_table import StoredTable
from clickledger.sources.targets import TargetTable
from clickledger.workspace import make_unique_path

FACT_WITH_RUN_NO = schemas.build_schema(
    schemas.build_schema(run_no=schemas.INT), schemas.HOURLY_FACT
)


@dataclass(frozen=True)
class ScheduledPipeline:
    """A pipeline with its sources and targets. ``warehouse`` has schema ``FACT_WITH_RUN_NO``."""

    spark: SparkSession
    jobs: Location
    publishers: Location
    events: TargetTable
    staging: str
    warehouse: TargetTable

    def run(
        self, run_no: int, run_time: datetime, num_events: int, seed: int
    ) -> list[RunManifest]:
        """Generate ``num_events`` events at ``run_time``, and load all events written by then.

        Both tables commit their progress atomically with their rows, so reruns and restarts are
        idempotent, and the later of two concurrent runs fails or is a no-op. Data that an earlier
        run staged but did not load is loaded first, under that run's number.
        """
        run_time, manifests = clock.utc(run_time), []
        self.events.create_if_absent()
        self.warehouse.create_if_absent()
        if self._cursor() < run_time:
            self._generate(run_time, num_events, seed)
        while (cursor := self._cursor()) < run_time:
            inputs = self.events.read(), read_owners(self.spark, self.jobs)
            manifests.append(
                stage_run(*inputs, self.staging, cursor, run_time, run_no=run_no)
            )
            load_run(self.spark, manifests[-1], self.warehouse)
        return manifests

    def _cursor(self) -> datetime:
        return clock.utc(self.warehouse.mark("cursor", INITIAL_CURSOR))

    def _generate(self, run_time: datetime, num_events: int, seed: int) -> None:
        events = self.events.pinned()
        if clock.utc(events.mark("generated_at", INITIAL_CURSOR)) < run_time:
            jobs = self.jobs.read(self.spark, schemas.JOB)
            publishers = self.publishers.read(self.spark, PUBLISHER_IDS)
            new_events = generate_events(jobs, publishers, num_events, seed, run_time)
            events.append(new_events, {"generated_at": run_time.isoformat()})


def run_scheduled_pipeline(
    spark: SparkSession,
    data_dir: str,
    events_per_job: int = 10,
    run_times: Sequence[datetime] = defaults.CYCLE_TIMES,
) -> DataFrame:
    """Run the pipeline at each run time on a copy of the log, and return the new warehouse table."""
    base_path = make_unique_path(spark, "chain")
    events = StoredTable(spark, f"{base_path}/events", schemas.TRACKING)
    events.replace(read_table(spark, data_dir, "tracking"))
    sources = (table_location(data_dir, name) for name in ("job", "master_publisher"))
    warehouse = StoredTable(spark, f"{base_path}/result", FACT_WITH_RUN_NO)
    pipeline = ScheduledPipeline(
        spark, *sources, events, f"{base_path}/staging", warehouse
    )
    num_events = events_per_job * read_table(spark, data_dir, "job").count()
    for run_no, run_time in enumerate(run_times, start=1):
        pipeline.run(run_no, run_time, num_events, seed=run_no)
    return warehouse.read()
