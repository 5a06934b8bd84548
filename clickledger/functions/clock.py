"""UTC calendar arithmetic on whole seconds since the Unix epoch.

Working on integers keeps results the same in every session time zone and keeps grouping keys
narrow.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    weekday,
)

MINUTE = 60
HOUR = 3_600
DAY = 86_400

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def utc(moment: str | datetime) -> datetime:
    """An ISO text or a datetime as a UTC datetime. A value without a zone is taken to be UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def to_epoch_micros(moment: datetime) -> int:
    return (utc(moment) - _EPOCH) // timedelta(microseconds=1)


def to_epoch_seconds(moment: datetime) -> int:
    return (utc(moment) - _EPOCH) // timedelta(seconds=1)


def from_micros(micros: int) -> datetime:
    return _EPOCH + timedelta(microseconds=micros)


def current_second() -> datetime:
    return datetime.now(timezone.utc).replace(microsecond=0)


def timestamp_literal(moment: datetime) -> Column:
    """A timestamp literal."""
    return timestamp_micros(lit(to_epoch_micros(moment)))


def period_index(second: Column, length: int) -> Column:
    """The number of the period of ``length`` that holds ``second``; negative before 1970."""
    return floor(second / length)


def date_from_epoch(second: Column) -> Column:
    return date_from_unix_date(period_index(second, DAY).cast("int"))


def hour_from_epoch(second: Column) -> Column:
    """The hour of the day, 0 to 23."""
    return pmod(period_index(second, HOUR), lit(24)).cast("int")


def truncate_to_week(day: Column) -> Column:
    """The Monday on or before a date."""
    return date_sub(day, weekday(day))


def format_timestamp(second: Column) -> Column:
    """The time as ``yyyy-MM-dd HH:mm:ss``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", second, epoch).cast("string")
