"""Validate and normalize raw tracking rows into events for aggregation.

Each event has two timestamps. The stored ``ts`` is the write time, used only for incremental reads.
The time encoded in ``create_time`` is the event time, which determines the event's date and hour.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import assert_true, col, count, count_if, format_string, when

from clickledger.functions import clock
from clickledger.functions.funnel import CLICK, FUNNEL_TYPES, is_event_type
from clickledger.functions.numbers import is_positive_finite
from clickledger.functions.timeuuid import is_time_uuid, uuid_to_epoch_seconds

# Starting cursor for a job's first run.
INITIAL_CURSOR = clock.utc("2000-01-01 00:00:00")

# Upper bound for reading an entire log that no longer receives writes.
MAX_TIMESTAMP = clock.utc(datetime.max)

CUTOFF_LAG = timedelta(minutes=5)

EVENT_ID_COLUMNS = ("job_id", "publisher_id", "campaign_id", "group_id")

# A placement is one job shown on one publisher.
PLACEMENT_KEY = ("job_id", "publisher_id")


def get_default_cutoff() -> datetime:
    """Return the default upper bound for incremental reads: the current time minus ``CUTOFF_LAG``.

    This lets in-flight writes finish, and prevents a future-dated row from advancing the cursor
    past rows that have not arrived yet.
    """
    return clock.current_second() - CUTOFF_LAG


def filter_by_write_time(
    tracking: DataFrame,
    cursor: datetime = INITIAL_CURSOR,
    until: datetime | None = None,
) -> DataFrame:
    """Return rows where ``cursor < ts <= until``. Rows with a null ``ts`` are always excluded."""
    df = tracking.filter(col("ts") > clock.timestamp_literal(cursor))
    return (
        df if until is None else df.filter(col("ts") <= clock.timestamp_literal(until))
    )


def has_valid_key() -> Column:
    return is_time_uuid(col("create_time"))


def has_placement() -> Column:
    """Return whether the job and publisher ids are both non-null and non-zero."""
    return (col("job_id") != 0) & (col("publisher_id") != 0)


class KeyValidationReport:
    """Counts total rows and invalid keys while a job reads a log, without an extra scan."""

    def watch(self, flagged: DataFrame) -> DataFrame:
        self._checked = flagged
        self._observation = Observation()
        return flagged.observe(self._observation, *self._totals())

    def counts(self) -> dict[str, int]:
        """Return ``rows_read`` and ``invalid_rows``. Blocks until the job's result is computed."""
        try:
            return self._observation.get
        except Py4JJavaError:
            # Adaptive query execution prunes a stage that yields no rows, along with its metrics.
            return self._checked.agg(*self._totals()).first().asDict()

    @staticmethod
    def _totals() -> list[Column]:
        invalid_count = count_if(~col("key_is_valid"))
        return [count("*").alias("rows_read"), invalid_count.alias("invalid_rows")]


def decode_event_times(
    tracking: DataFrame,
    *,
    strict: bool = False,
    report: KeyValidationReport | None = None,
    keep_invalid: bool = False,
) -> DataFrame:
    """Decode each valid ``create_time`` into ``event_second``, in seconds since the epoch.

    Rows with an invalid key are counted in ``report`` and dropped, or fail the job if ``strict``.
    With ``keep_invalid``, rows that would be dropped are kept with a null ``event_second``.
    """
    flagged = tracking.withColumn("key_is_valid", has_valid_key())
    is_valid = col("key_is_valid")
    if report:
        flagged = report.watch(flagged)
    if strict:
        error_message = format_string(
            "create_time is not a version-1 UUID: %s", "create_time"
        )
        is_valid = assert_true(is_valid, error_message).isNull()
    elif keep_invalid:
        epoch_seconds = when(is_valid, uuid_to_epoch_seconds(col("create_time")))
        return flagged.withColumn("event_second", epoch_seconds).drop("key_is_valid")
    valid_events = flagged.filter(is_valid).drop("key_is_valid")
    return valid_events.withColumn(
        "event_second", uuid_to_epoch_seconds(col("create_time"))
    )


def fill_unknowns(events: DataFrame) -> DataFrame:
    """Replace null ids and null or NaN bids with 0, making them indistinguishable from a real 0."""
    return events.fillna(0, subset=[*EVENT_ID_COLUMNS, "bid"])


def funnel_events(tracking: DataFrame, *event_types: str) -> DataFrame:
    """Return decoded events of the given types (all four by default), with unknowns set to 0."""
    return fill_unknowns(
        decode_event_times(tracking.filter(is_event_type(*event_types or FUNNEL_TYPES)))
    )


def priced_clicks(tracking: DataFrame) -> DataFrame:
    """Return clicks with a positive, finite bid."""
    return funnel_events(tracking.filter(is_positive_finite("bid")), CLICK)


def event_date() -> Column:
    """Return the UTC date of ``event_second``."""
    return clock.date_from_epoch(col("event_second")).alias("event_date")


def event_week() -> Column:
    """Return the Monday on or before the date of ``event_second``."""
    return clock.truncate_to_week(clock.date_from_epoch(col("event_second"))).alias(
        "week_start"
    )


def event_hour() -> Column:
    """Return ``event_second`` as whole hours since the epoch."""
    return clock.period_index(col("event_second"), clock.HOUR).alias("event_hour")
