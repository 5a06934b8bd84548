"""Two-step warehouse ingestion: stage the hourly fact as CSV, then load the staged files."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clickledger import defaults, schemas
from clickledger.operators.csv_lines import STAGED_FACT_COLUMNS
from clickledger.operators.dimensions import get_job_owners
from clickledger.operators.events import INITIAL_CURSOR, filter_by_write_time
from clickledger.operators.hourly import build_fact
from clickledger.sources.csv_files import read_staged_fact, write_staged_fact
from clickledger.sources.location import read_tables
from clickledger.sources.stored_table import StoredTable
from clickledger.sources.targets import TargetTable
from clickledger.sources.text_files import parsed_files, scan_text
from clickledger.workspace import make_unique_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Counts of loaded and rejected lines, excluding headers."""

    loaded_lines: int
    rejected_lines: int


def stage_fact(
    tracking: DataFrame,
    owners: DataFrame,
    folder: str,
    cursor: datetime = INITIAL_CURSOR,
    until: datetime | None = None,
    *,
    single_file: bool = False,
) -> None:
    """Build the hourly fact from rows written after ``cursor`` and append it to a staging folder.

    ``owners`` maps ``job_id`` to ``company_id``. Existing files are left unchanged, so an hour that
    spans two runs has a row from each.
    """
    fact = build_fact(filter_by_write_time(tracking, cursor, until), owners)
    write_staged_fact(fact, folder, single_file=single_file)


def load_staged_files(
    spark: SparkSession, path: str, table: TargetTable, quarantine_path: str
) -> LoadReport:
    """Append the CSV files at ``path`` to the warehouse table, creating it if it does not exist.

    Fields map to columns by position. Malformed lines are quarantined with their file name and
    line number before the load commits, so none are silently dropped.
    """
    table.create_if_absent()
    with parsed_files(scan_text(spark, path), path, STAGED_FACT_COLUMNS) as parsed:
        StoredTable(spark, quarantine_path, schemas.FILE_LINES).append(parsed.rejected)
        table.append(parsed.valid)
    report = LoadReport(parsed.valid_lines, parsed.rejected_lines)
    log.info("Loaded %s: %s", path, report)
    return report


def stage_hourly_fact_csv(
    spark: SparkSession, data_dir: str, cutoff: datetime = defaults.CURSOR
) -> DataFrame:
    """Stage the hourly fact in two runs, through ``cutoff`` and after it, and read it back."""
    tracking, jobs = read_tables(spark, data_dir, "tracking", "job")
    folder = make_unique_path(spark, "staging")
    stage_fact(tracking, get_job_owners(jobs), folder, until=cutoff)
    stage_fact(tracking, get_job_owners(jobs), folder, cursor=cutoff)
    return read_staged_fact(spark, folder)
