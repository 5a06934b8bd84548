"""Archive old events to keep the live event table small.

A move takes two commits: rows are appended to the archive, then deleted from the live table. The
first commit records the source version of the live table in its metadata. A later run uses that to
complete an interrupted move, preserving any rows that have arrived since.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, unix_seconds, when

from clickledger import defaults, schemas
from clickledger.functions import clock
from clickledger.functions.timeuuid import uuid_to_epoch_seconds
from clickledger.operators.events import has_valid_key
from clickledger.sources.location import read_table
from clickledger.sources.stored_table import StoredTable
from clickledger.workspace import make_unique_path


def retention_date() -> Column:
    """Return the later of the event date and arrival date, so late events age from arrival."""
    event_seconds = when(has_valid_key(), uuid_to_epoch_seconds(col("create_time")))
    return clock.date_from_epoch(greatest(event_seconds, unix_seconds("ts")))


def open_tier_store(spark: SparkSession, path: str) -> StoredTable:
    """Open a live or archive event table. Both are partitioned by retention date."""
    return StoredTable(spark, path, schemas.TRACKING, by_date=retention_date())


def archive_events(
    live: StoredTable, archive: StoredTable, cut_off: date
) -> list[date]:
    """Archive the rows of all dates before ``cut_off``, and return those dates.

    Rows with a null retention date stay live. Files for other dates are not read or rewritten.
    """
    _complete_move(live, archive)
    target, source = archive.pinned(), live.pinned()
    if target.mark("move") != source.mark("move"):
        raise FileExistsError(f"Another run is moving events to {archive.path}")
    expired_dates = _get_expired_dates(source, cut_off)
    if expired_dates:
        move_metadata = {"version": source.version, "cut_off": cut_off.isoformat()}
        target.append(source.read(expired_dates), {"move": move_metadata})
        _complete_move(live, archive)
    return expired_dates


def archive_tracking(
    spark: SparkSession,
    data_dir: str,
    cut_offs: Sequence[date] = defaults.ARCHIVE_CUTOFFS,
) -> DataFrame:
    """Archive a copy of the log in one run per cut-off, and return the rows of both tiers."""
    base_path = make_unique_path(spark, "tiers")
    tiers = {
        name: open_tier_store(spark, f"{base_path}/{name}")
        for name in ("live", "archive")
    }
    tiers["live"].replace(read_table(spark, data_dir, "tracking"))
    for cut_off in cut_offs:
        archive_events(**tiers, cut_off=cut_off)
    live, archived = (
        table.read().withColumns(
            {"retention_date": retention_date(), "tier": lit(name)}
        )
        for name, table in tiers.items()
    )
    return live.union(archived)


def _complete_move(live: StoredTable, archive: StoredTable) -> None:
    live = live.pinned()
    move_metadata = archive.mark("move")
    if move_metadata in (None, live.mark("move")):
        return
    source = live.pinned(move_metadata["version"])
    expired_dates = _get_expired_dates(
        source, date.fromisoformat(move_metadata["cut_off"])
    )
    dates_to_check = expired_dates if live.version > source.version else []
    new_rows = live.read(dates_to_check).exceptAll(source.read(dates_to_check))
    live.replace_dates(new_rows, expired_dates, {"move": move_metadata})


def _get_expired_dates(table: StoredTable, cut_off: date) -> list[date]:
    return sorted(day for day in table.dates() if day is not None and day < cut_off)
