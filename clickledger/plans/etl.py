"""The scheduled ETL pipeline as one application: extract, build the fact, stage it and load it.

A run covers the span of write times from its cursor to the latest row it finds. Once its files are
complete it publishes a manifest beside them, and its load is committed atomically with that span.
Runs are therefore idempotent: a retry skips completed steps and never loads a row twice. If two
runs overlap, the later one either fails or is a no-op.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from clickledger import schemas
from clickledger.functions import clock
from clickledger.operators.events import (
    MAX_TIMESTAMP,
    INITIAL_CURSOR,
    KeyValidationReport,
    get_default_cutoff,
    filter_by_write_time,
)
from clickledger.operators.hourly import build_fact
from clickledger.plans.lookups import CompanyFiles, read_owners
from clickledger.sources.csv_files import write_staged_fact
from clickledger.sources.declared import conform_to_schema, inexact_integer_checks
from clickledger.sources.files import SharedPath
from clickledger.sources.location import Location, table_location
from clickledger.sources.stored_table import StoredTable
from clickledger.sources.targets import TargetTable, load_staged_fact
from clickledger.workspace import make_unique_path

log = logging.getLogger(__name__)

_RUN_MANIFEST_FILE = "_receipt.json"


@dataclass(frozen=True)
class RunManifest:
    """Metadata for a staged run, covering write times in ``(cursor, next_cursor]`` (ISO format).

    ``rejected_rows`` counts rows with an id that is not an exact integer, which are written as
    Parquet to ``quarantine``. ``rows_read`` counts the rest, of which ``invalid_rows`` had no
    valid key.
    """

    cursor: str
    next_cursor: str
    folder: str | None = None
    rows_read: int = 0
    invalid_rows: int = 0
    rejected_rows: int = 0
    quarantine: str | None = None
    run_no: int | None = None


def run_etl(
    spark: SparkSession,
    tracking: Location,
    owners: Location | CompanyFiles,
    staging_dir: str,
    table: TargetTable,
    cursor: datetime | None = None,
    until: datetime | None = None,
    *,
    strict: bool = False,
) -> RunManifest:
    """Aggregate the events written after ``cursor`` and load them into the warehouse table.

    Without a cursor, the run resumes from the table's last load. Without ``until`` it stops at
    the default cutoff, so that its last second is no longer receiving writes. ``owners`` is the job
    table, or the company exports for the legacy lookup.
    """
    table.create_if_absent()
    cursor = clock.utc(cursor or table.mark("cursor", INITIAL_CURSOR))
    events = tracking.read_unchecked(spark, schemas.TRACKING)
    manifest = _read_run_manifest(spark, staging_dir, cursor)
    if manifest is None:
        new_events = filter_by_write_time(events, cursor, until or get_default_cutoff())
        (max_ts_micros,) = new_events.agg(unix_micros(F.max("ts"))).first()
        if max_ts_micros is None:
            return RunManifest(cursor.isoformat(), cursor.isoformat())
        span = cursor, clock.from_micros(max_ts_micros)
        manifest = stage_run(
            events, read_owners(spark, owners), staging_dir, *span, strict=strict
        )
    load_run(spark, manifest, table)
    log.info("Finished %s", manifest)
    return manifest


def stage_run(
    tracking: DataFrame,
    owners: DataFrame,
    staging_dir: str,
    cursor: datetime,
    next_cursor: datetime,
    *,
    strict: bool = False,
    run_no: int | None = None,
) -> RunManifest:
    """Stage a span of write times in its own folder, unless a manifest exists for ``cursor``."""
    spark = tracking.sparkSession
    if manifest := _read_run_manifest(spark, staging_dir, cursor):
        return manifest
    run_folder = _run_folder(spark, staging_dir, cursor)
    attempt_id = uuid.uuid4().hex
    events = filter_by_write_time(tracking, cursor, next_cursor)
    rejection_info = {}
    if checks := inexact_integer_checks(events, schemas.TRACKING):
        is_malformed = reduce(or_, checks)
        quarantine_path = (run_folder / "_quarantine" / attempt_id).uri
        events.filter(is_malformed).write.parquet(quarantine_path)
        rejected_count = spark.read.parquet(quarantine_path).count()
        rejection_info = {
            "rejected_rows": rejected_count,
            "quarantine": quarantine_path,
        }
        events = conform_to_schema(events.filter(~is_malformed), schemas.TRACKING)

    key_report = KeyValidationReport()
    folder = (run_folder / attempt_id).uri
    write_staged_fact(
        build_fact(events, owners, strict=strict, report=key_report), folder
    )
    span = cursor.isoformat(), next_cursor.isoformat()
    manifest = RunManifest(
        *span, folder, **key_report.counts(), **rejection_info, run_no=run_no
    )
    (run_folder / _RUN_MANIFEST_FILE).publish_json(asdict(manifest))
    return manifest


def load_run(spark: SparkSession, manifest: RunManifest, table: TargetTable) -> None:
    """Load a staged run by column position, unless its span is already loaded.

    Raises ``ValueError`` if the run partially overlaps an earlier one, since its aggregates cannot
    be split.
    """
    if manifest.folder is None:
        return
    table = table.pinned()
    start = clock.utc(manifest.cursor)
    end = clock.utc(manifest.next_cursor)
    loaded_spans = [
        (clock.utc(low), clock.utc(high))
        for low, high in table.mark("loaded_spans", [])
    ]
    if any(low <= start and end <= high for low, high in loaded_spans):
        return
    if any(low < end and start < high for low, high in loaded_spans):
        raise ValueError(
            f"Some rows written between {start} and {end} are already loaded"
        )
    spans = [
        (low.isoformat(), high.isoformat())
        for low, high in _merge_adjacent_spans([*loaded_spans, (start, end)])
    ]
    metadata = {"loaded_spans": spans, "cursor": spans[-1][1]}
    labels = {} if manifest.run_no is None else {"run_no": manifest.run_no}
    load_staged_fact(spark, manifest.folder, table, metadata, **labels)


def etl_end_to_end(
    spark: SparkSession, data_dir: str, cursor: datetime = INITIAL_CURSOR
) -> DataFrame:
    """Run the pipeline once into a new warehouse table, and return that table."""
    folder = make_unique_path(spark, "etl")
    table = StoredTable(spark, f"{folder}/result", schemas.HOURLY_FACT)
    tracking = table_location(data_dir, "tracking")
    jobs = table_location(data_dir, "job")
    run_etl(spark, tracking, jobs, f"{folder}/staging", table, cursor, MAX_TIMESTAMP)
    return table.read()


def _run_folder(spark: SparkSession, staging_dir: str, cursor: datetime) -> SharedPath:
    return SharedPath(spark, staging_dir) / f"run-{clock.utc(cursor):%Y%m%dT%H%M%S.%f}"


def _read_run_manifest(
    spark: SparkSession, staging_dir: str, cursor: datetime
) -> RunManifest | None:
    manifest_path = _run_folder(spark, staging_dir, cursor) / _RUN_MANIFEST_FILE
    return RunManifest(**manifest_path.read_json()) if manifest_path.exists() else None


def _merge_adjacent_spans(
    spans: list[tuple[datetime, datetime]],
) -> list[tuple[datetime, datetime]]:
    """Sort the spans and merge adjacent ones, so that consecutive runs leave a single entry."""
    merged: list[tuple[datetime, datetime]] = []
    for start, end in sorted(spans):
        if merged and merged[-1][1] == start:
            start = merged.pop()[0]
        merged.append((start, end))
    return merged
