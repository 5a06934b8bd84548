"""CLI subcommands. Each parameter becomes an option, and the docstring becomes the help text."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from clickledger import schemas
from clickledger.catalog import discover_folder_jobs, parse_parameters
from clickledger.operators.events import KeyValidationReport
from clickledger.plans import companies, event_table, imports, staged_files, warehouse
from clickledger.plans.archive import archive_events, retention_date, open_tier_store
from clickledger.plans.chain import FACT_WITH_RUN_NO, ScheduledPipeline
from clickledger.plans.etl import run_etl
from clickledger.plans.fact import build_fact_from_sources
from clickledger.plans.generation import generate_events
from clickledger.plans.lookups import (
    PUBLISHER_IDS,
    CompanyFiles,
    copy_job_dimension,
    read_owners,
)
from clickledger.plans.refresh import open_fact_store, refresh_fact
from clickledger.plans.staging import load_staged_files, stage_fact
from clickledger.sources.location import Location
from clickledger.sources.stored_table import (
    StoredTable,
    compact_stored_table,
    read_stored_table,
)
from clickledger.sources.targets import open_target
from clickledger.sources.text_files import read_lines
from clickledger.streaming.budget_alerts import BudgetAlertJob
from clickledger.streaming.click_bursts import ClickBurstJob
from clickledger.streaming.closed_hours import ClosedHoursJob
from clickledger.streaming.hourly_fact import HourlyFactJob
from clickledger.streaming.ingest import IngestJob
from clickledger.streaming.last_hour import LastHourJob
from clickledger.streaming.staged_files import StagedFileJob
from clickledger.streaming.unexplained_conversions import UnattributedConversionJob

# Maps each stream name to its job class and the CLI options for its required dimension tables.
STREAMS = {
    "hourly-fact": (HourlyFactJob, ["jobs"]),
    "ingest": (IngestJob, []),
    "staged-files": (StagedFileJob, []),
    "closed-hours": (ClosedHoursJob, []),
    "last-hour": (LastHourJob, []),
    "budget-alerts": (BudgetAlertJob, ["groups"]),
    "unexplained-conversions": (UnattributedConversionJob, []),
    "click-bursts": (ClickBurstJob, []),
}


def etl(
    spark: SparkSession,
    tracking: Location,
    staging: str,
    table: Location,
    jobs: Location | None = None,
    company_files: str | None = None,
    cursor: datetime | None = None,
    until: datetime | None = None,
    strict: bool = False,
) -> object:
    """Extract new events, build the hourly fact, stage it as CSV and load the warehouse."""
    company_source = _resolve_company_source(jobs, company_files)
    target = open_target(spark, table, schemas.HOURLY_FACT)
    return asdict(
        run_etl(
            spark,
            tracking,
            company_source,
            staging,
            target,
            cursor,
            until,
            strict=strict,
        )
    )


def cycle(
    spark: SparkSession,
    tracking: Location,
    jobs: Location,
    publishers: Location,
    staging: str,
    table: Location,
    run_no: int,
    run_time: datetime,
    count: int,
    seed: int,
) -> object:
    """Append synthetic events to the event table, then stage and load all new data."""
    event_target = open_target(spark, tracking, schemas.TRACKING, retention_date())
    pipeline = ScheduledPipeline(
        spark,
        jobs,
        publishers,
        event_target,
        staging,
        open_target(spark, table, FACT_WITH_RUN_NO),
    )
    return [asdict(result) for result in pipeline.run(run_no, run_time, count, seed)]


def fact(
    spark: SparkSession,
    tracking: Location,
    output: Location,
    jobs: Location | None = None,
    company_files: str | None = None,
    strict: bool = False,
) -> object:
    """Append the hourly fact for the full event log to a table and report invalid key counts."""
    company_source = _resolve_company_source(jobs, company_files)
    key_report = KeyValidationReport()
    output.append(
        build_fact_from_sources(
            spark, tracking, company_source, strict=strict, report=key_report
        )
    )
    return key_report.counts()


def stage(
    spark: SparkSession,
    tracking: Location,
    staging: str,
    cursor: datetime,
    jobs: Location | None = None,
    company_files: str | None = None,
    until: datetime | None = None,
    single_file: bool = False,
) -> None:
    """Append the hourly fact for events after the cursor to a staging folder as CSV."""
    events_df = tracking.read(spark, schemas.TRACKING)
    company_lookup = read_owners(spark, _resolve_company_source(jobs, company_files))
    stage_fact(
        events_df, company_lookup, staging, cursor, until, single_file=single_file
    )


def load(spark: SparkSession, files: str, table: Location, quarantine: str) -> object:
    """Load staged CSV files into the warehouse table and quarantine malformed lines."""
    target = open_target(spark, table, schemas.HOURLY_FACT)
    return asdict(load_staged_files(spark, files, target, quarantine))


def refresh(
    spark: SparkSession,
    tracking: Location,
    jobs: Location,
    store: str,
    until: datetime | None = None,
) -> object:
    """Incrementally refresh a stored hourly fact table from its saved cursor."""
    changed_dates = refresh_fact(
        open_fact_store(spark, store), *_read_inputs(spark, tracking, jobs), until
    )
    return {"changed_dates": sorted(day.isoformat() for day in changed_dates)}


def publish(
    spark: SparkSession,
    tracking: Location,
    jobs: Location,
    output: Location,
    target_assigns_ids: bool = False,
) -> None:
    """Append the hourly fact to a table using the 16-column warehouse schema."""
    fact_df = warehouse.fresh_rows(*_read_inputs(spark, tracking, jobs))
    warehouse.publish_rows(fact_df, output, target_assigns_ids=target_assigns_ids)


def merge(spark: SparkSession, tracking: Location, jobs: Location, store: str) -> None:
    """Merge the hourly fact into a stored warehouse table, replacing stale hours."""
    fact_df = warehouse.fresh_rows(*_read_inputs(spark, tracking, jobs))
    warehouse.merge_into_warehouse(
        warehouse.open_warehouse_store(spark, store), fact_df
    )


def backfill(
    spark: SparkSession,
    tracking: Location,
    jobs: Location,
    store: str,
    first: date,
    last: date,
) -> None:
    """Backfill a date range in a stored warehouse table from the event log."""
    fact_df = warehouse.fresh_rows(*_read_inputs(spark, tracking, jobs))
    warehouse.backfill_dates(
        warehouse.open_warehouse_store(spark, store), fact_df, first, last
    )


def validate(spark: SparkSession, tracking: Location, folder: str) -> object:
    """Split raw events into clean and quarantine tables and count violations per rule."""
    return event_table.validate_events(
        tracking.read(spark, schemas.TRACKING), folder
    ).rule_counts


def upsert_events(spark: SparkSession, tracking: Location, store: str) -> None:
    """Upsert raw events into a stored table, keeping the latest write for each key."""
    batch_df = tracking.read(spark, schemas.TRACKING)
    event_table.upsert_events(event_table.open_event_store(spark, store), batch_df)


def archive(
    spark: SparkSession,
    store: str,
    folder: str,
    cut_off: date,
    tracking: Location | None = None,
) -> object:
    """Append any input events to a live stored table, then archive events before the cutoff."""
    live_store = open_tier_store(spark, store)
    if tracking:
        live_store.append(tracking.read(spark, schemas.TRACKING))
    archived_dates = archive_events(live_store, open_tier_store(spark, folder), cut_off)
    return {"moved_dates": [day.isoformat() for day in archived_dates]}


def import_tables(
    spark: SparkSession, exports: list[tuple[str, str]], folder: str
) -> object:
    """Load CSV exports of relational tables into a data directory and profile their columns."""
    profile_df = imports.import_tables(spark, dict(exports), folder)
    return [row.asDict() for row in profile_df.collect()]


def copy_table(spark: SparkSession, source: Location, name: str, data_dir: str) -> None:
    """Copy a relational table from a database or files into a data directory."""
    imports.copy_table(spark, source, data_dir, name)


def import_events(spark: SparkSession, files: str, output: Location) -> None:
    """Append a CSV dump of raw events to the event table."""
    imports.import_events(spark, files, output)


def merge_companies(spark: SparkSession, files: str, store: str, folder: str) -> object:
    """Merge company CSV exports into a stored company table and quarantine malformed lines."""
    parsed_exports = companies.import_exports(read_lines(spark, files), folder)
    merged_df = companies.merge_exports(
        StoredTable(spark, store, schemas.COMPANY), parsed_exports
    )
    return dict(merged_df.groupBy("action").count().collect())


def audit_staging(
    spark: SparkSession, files: str, output: Location | None = None
) -> None:
    """Report each staged file's contents, malformed line count and any file it duplicates."""
    _write_or_show(staged_files.build_file_manifest(read_lines(spark, files)), output)


def fold_staging(spark: SparkSession, files: str, store: str) -> None:
    """Compact staged files into a stored table with one row per hourly key, ignoring reruns."""
    staged_files.compact_lines(read_lines(spark, files), store)


def copy_jobs(spark: SparkSession, jobs: Location, store: str) -> None:
    """Overwrite the stored job dimension with the current job table."""
    copy_job_dimension(spark, jobs, store)


def generate(
    spark: SparkSession,
    jobs: Location,
    publishers: Location,
    output: Location,
    count: int,
    seed: int,
    write_time: datetime | None = None,
) -> None:
    """Append synthetic events for the given jobs and publishers to the event table."""
    dimensions = jobs.read(spark, schemas.JOB), publishers.read(spark, PUBLISHER_IDS)
    output.append(generate_events(*dimensions, count, seed, write_time))


def stream(
    spark: SparkSession,
    kind: str,
    source: Location,
    folder: str,
    jobs: Location | None = None,
    groups: Location | None = None,
    once: bool = False,
    finish: bool = False,
) -> None:
    """Run a streaming job on a five-minute trigger, resuming from the checkpoint in its folder."""
    job_class, required_options = STREAMS[kind]
    dimensions = [{"jobs": jobs, "groups": groups}[name] for name in required_options]
    if None in dimensions:
        raise SystemExit(f"The {kind} stream needs --{' --'.join(required_options)}")
    job = job_class(spark, source, folder, *dimensions)
    if finish:
        job.finish()
    elif once:
        job.catch_up()
    else:
        job.start().awaitTermination()


def run(
    spark: SparkSession,
    job: str,
    data_dir: str,
    parameters: list[tuple[str, str]] | None = None,
    output: Location | None = None,
) -> None:
    """Run a report, audit or model on a data directory, and save or preview its result."""
    job_fn = discover_folder_jobs()[job]
    try:
        job_kwargs = parse_parameters(job_fn, dict(parameters or ()))
    except ValueError as error:
        raise SystemExit(str(error)) from error
    _write_or_show(job_fn(spark, data_dir, **job_kwargs), output)


def export(spark: SparkSession, store: str, output: Location | None = None) -> None:
    """Save or preview the current rows of a stored table."""
    _write_or_show(read_stored_table(spark, store), output)


def compact(spark: SparkSession, store: str) -> object:
    """Compact a stored table's small files and list the superseded folders."""
    return {"superseded_folders": compact_stored_table(spark, store)}


COMMANDS: tuple[Callable[..., object], ...] = (
    etl,
    cycle,
    fact,
    stage,
    load,
    refresh,
    publish,
    merge,
    backfill,
    validate,
    upsert_events,
    archive,
    import_tables,
    copy_table,
    import_events,
    merge_companies,
    audit_staging,
    fold_staging,
    copy_jobs,
    generate,
    stream,
    run,
    export,
    compact,
)


def _resolve_company_source(
    jobs: Location | None, company_files: str | None
) -> Location | CompanyFiles:
    if (jobs is None) == (company_files is None):
        raise SystemExit("Give either --jobs or --company-files")
    return jobs or CompanyFiles(company_files)


def _read_inputs(
    spark: SparkSession, tracking: Location, jobs: Location
) -> tuple[DataFrame, DataFrame]:
    return tracking.read(spark, schemas.TRACKING), jobs.read(spark, schemas.JOB)


def _write_or_show(df: DataFrame, output: Location | None) -> None:
    if output:
        output.append(df)
    else:
        df.show(truncate=False)
