"""The hourly fact table: spend, mean bid and funnel counts per job, publisher, campaign and group."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date

from clickledger import schemas
from clickledger.functions import clock
from clickledger.functions.funnel import (
    CLICK,
    COUNT_COLUMN,
    FUNNEL_COUNTS,
    FUNNEL_TYPES,
    click_spend,
    is_event_type,
    count_by_event_type,
)
from clickledger.functions.numbers import (
    ratio_or_zero,
    sum_columns,
    fill_nulls_with_zero,
)
from clickledger.operators.events import (
    EVENT_ID_COLUMNS,
    KeyValidationReport,
    event_hour,
    fill_unknowns,
    funnel_events,
    decode_event_times,
)

FACT_KEY = (*EVENT_ID_COLUMNS, "Date", "Hour")

# Source label in the warehouse for rows built from the event log.
EVENT_SOURCE = "Cassandra"

# Target number of source events per task when merging the hourly tables.
EVENTS_PER_TASK = 500_000


def build_fact(
    tracking: DataFrame,
    owners: DataFrame,
    *,
    strict: bool = False,
    report: KeyValidationReport | None = None,
    source: str = EVENT_SOURCE,
) -> DataFrame:
    """Build the 14-column fact table from raw events in one scan and one aggregation.

    ``owners`` maps ``job_id`` to ``company_id`` and is unique on ``job_id``. It is joined after the
    aggregation, when even a skewed job has only a few rows per hour. ``strict`` and ``report``
    apply to invalid keys of any event type; see :func:`decode_event_times`.
    """
    events = decode_event_times(tracking, strict=strict, report=report).filter(
        is_event_type(*FUNNEL_TYPES)
    )
    return with_owners(aggregate_hourly_metrics(fill_unknowns(events)), owners, source)


def aggregate_hourly_metrics(events: DataFrame) -> DataFrame:
    """Aggregate funnel events by fact key. Spend and mean bid are 0 for hours without clicks."""
    return to_metric_schema(
        events.groupBy(*EVENT_ID_COLUMNS, event_hour()).agg(*hourly_agg_exprs())
    )


def hourly_agg_exprs() -> list[Column]:
    """Return the fact table's additive aggregate expressions, shared by batch and streaming."""
    return [click_spend("spend_hour"), *count_by_event_type()]


def to_metric_schema(totals: DataFrame) -> DataFrame:
    """Convert totals per ``event_hour`` to the metric schema, adding date, hour and mean bid."""
    derived_columns = {**_date_and_hour(), "bid_set": _mean_bid()}
    return totals.withColumns(derived_columns).select(*schemas.HOURLY_METRICS.names)


def fact_hour() -> Column:
    """Return a row's ``Date`` and ``Hour`` as hours since the epoch."""
    return unix_date("Date").cast("long") * 24 + col("Hour")


def reaggregate_metrics(pieces: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate partial metrics to one row per key, including any ``extra_aggs``.

    The mean bid is recomputed from the sums; a mean of means would be wrong.
    """
    totals = pieces.groupBy(*FACT_KEY).agg(
        *sum_columns("spend_hour", *FUNNEL_COUNTS), *extra_aggs
    )
    return totals.withColumn("bid_set", _mean_bid())


def add_to_fact(fact: DataFrame, metrics: DataFrame, owners: DataFrame) -> DataFrame:
    """Return the fact table with incremental ``metrics`` added to its totals."""
    return with_owners(
        reaggregate_metrics(fact.select(*metrics.columns).unionByName(metrics)), owners
    )


def with_owners(
    metrics: DataFrame, owners: DataFrame, source: str = EVENT_SOURCE
) -> DataFrame:
    """Add the source label and ``company_id``, which is null for unknown jobs."""
    return (
        metrics.withColumn("sources", lit(source))
        .join(owners.select("job_id", "company_id"), "job_id", "left")
        .select(*schemas.HOURLY_FACT.names)
    )


def build_metric_table(tracking: DataFrame, event_type: str) -> DataFrame:
    """Build the hourly table for one event type: its count and, for clicks, spend and mean bid."""
    return _select_event_type_metrics(
        aggregate_hourly_metrics(funnel_events(tracking, event_type)), event_type
    )


def build_metric_tables(tracking: DataFrame) -> dict[str, DataFrame]:
    """Build an hourly table per event type. Used together, they share one scan and aggregation.

    The log is counted first. If it is too large for one task, the totals are repartitioned in
    proportion to its row count. Otherwise each task would aggregate its partition once per table
    and merge the results, all in memory at once.

    Grand totals are reported to the session's query listeners. Observing them also prevents the
    optimizer from planning a separate pruned scan for each table.
    """
    events = (
        funnel_events(tracking).select("*", event_hour()).withColumns(_date_and_hour())
    )
    totals = events.groupBy(*FACT_KEY).agg(*hourly_agg_exprs())
    num_partitions = math.ceil(tracking.count() / EVENTS_PER_TASK)
    if num_partitions > 1:
        # Reverse the key, or Spark drops this shuffle when the session's partition count matches.
        totals = totals.repartition(num_partitions, *reversed(FACT_KEY))
    observed = totals.observe(
        f"totals-{uuid.uuid4().hex}", *sum_columns("spend_hour", *FUNNEL_COUNTS)
    )
    metrics = observed.withColumn("bid_set", _mean_bid())
    return {
        event_type: _select_event_type_metrics(metrics, event_type)
        for event_type in FUNNEL_TYPES
    }


def merge_metric_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Merge tables into one row per fact key, with nulls where a table lacks the key.

    Each table must be unique on the key, and metric columns must not overlap. Equivalent to chained
    full outer joins, but uses one shuffle regardless of the number of tables.
    """
    tables = list(tables)
    metrics = [
        name for table in tables for name in table.columns if name not in FACT_KEY
    ]
    if len(set(metrics)) < len(metrics):
        raise ValueError(f"Each metric must come from one table only, got {metrics}")
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    return unioned.groupBy(*FACT_KEY).agg(
        *[F.max(name).alias(name) for name in metrics]
    )


def build_fact_from_metric_tables(
    tables: Iterable[DataFrame], owners: DataFrame
) -> DataFrame:
    """Build the fact table from the four hourly tables, filling missing metrics with 0."""
    merged = merge_metric_tables(tables)
    filled = merged.withColumns(
        fill_nulls_with_zero("spend_hour", "bid_set", *FUNNEL_COUNTS)
    )
    return with_owners(filled, owners)


def _select_event_type_metrics(metrics: DataFrame, event_type: str) -> DataFrame:
    count_column = COUNT_COLUMN[event_type]
    columns = (
        ["spend_hour", count_column, "bid_set"]
        if event_type == CLICK
        else [count_column]
    )
    return metrics.filter(col(count_column) > 0).select(*FACT_KEY, *columns)


def _date_and_hour() -> dict[str, Column]:
    hour_start = col("event_hour") * clock.HOUR
    return {
        "Date": clock.date_from_epoch(hour_start),
        "Hour": clock.hour_from_epoch(hour_start),
    }


def _mean_bid() -> Column:
    return ratio_or_zero("spend_hour", "clicks")
