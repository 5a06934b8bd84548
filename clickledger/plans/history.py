"""Rebuild the full hourly fact history from the event log, staged files and warehouse table.

The log holds limited history, so earlier hours come from the staged files or the warehouse table.
Each key is taken from a single source: the first in that order that contains it.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, min_by, unix_micros

from clickledger import schemas
from clickledger.functions import clock
from clickledger.operators.dimensions import get_job_owners
from clickledger.operators.events import (
    MAX_TIMESTAMP,
    funnel_events,
    get_default_cutoff,
    filter_by_write_time,
)
from clickledger.operators.hourly import (
    FACT_KEY,
    reaggregate_metrics,
    aggregate_hourly_metrics,
    with_owners,
)
from clickledger.operators.warehouse_layout import (
    has_valid_hour,
    get_latest_rows,
    to_fact_schema,
)
from clickledger.plans.refresh import snapshot_cursor_boundary, open_fact_store
from clickledger.plans.staged_files import parse_staged_rows, drop_duplicate_files
from clickledger.sources.location import read_tables
from clickledger.sources.stored_table import StoredTable
from clickledger.workspace import make_unique_path


def rebuild_history(
    store: StoredTable,
    warehouse: DataFrame,
    staged_lines: DataFrame,
    tracking: DataFrame,
    jobs: DataFrame,
    until: datetime | None = None,
) -> None:
    """Backfill a new fact store and set the cursor from which incremental refreshes resume.

    The log is read through ``until`` or the default cutoff, including rows with a null ``ts``.
    Keys missing from the log are aggregated from the deduplicated staged files, falling back to
    the latest warehouse row. Every row gets its owning company from the job table.
    """
    store = store.pinned()
    if store.mark("cursor") is not None:
        raise ValueError(
            f"{store.path} has been refreshed; a rebuild could lose counted events"
        )
    events = tracking.filter(
        isnull("ts")
        | (col("ts") <= clock.timestamp_literal(until or get_default_cutoff()))
    )
    sources_by_priority = [
        aggregate_hourly_metrics(funnel_events(events)),
        reaggregate_metrics(parse_staged_rows(drop_duplicate_files(staged_lines))),
        reaggregate_metrics(
            to_fact_schema(get_latest_rows(warehouse.filter(has_valid_hour())))
        ),
    ]
    ranked = [
        df.withColumn("rank", lit(rank)) for rank, df in enumerate(sources_by_priority)
    ]
    metric_columns = [
        name for name in schemas.HOURLY_METRICS.names if name not in FACT_KEY
    ]
    metrics = (
        reduce(DataFrame.unionByName, ranked)
        .groupBy(*FACT_KEY)
        .agg(*[min_by(name, "rank").alias(name) for name in metric_columns])
    )
    (max_ts_micros,) = (
        filter_by_write_time(events).agg(unix_micros(F.max("ts"))).first()
    )
    metadata = (
        None
        if max_ts_micros is None
        else snapshot_cursor_boundary(store, events, clock.from_micros(max_ts_micros))
    )
    store.replace(with_owners(metrics, get_job_owners(jobs)), metadata)


def rebuild_fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full hourly fact from the warehouse table, the staged files and the log."""
    table_names = ("warehouse_events", "staged_result_csv", "tracking", "job")
    store = open_fact_store(spark, make_unique_path(spark, "fact-history"))
    rebuild_history(store, *read_tables(spark, data_dir, *table_names), MAX_TIMESTAMP)
    return store.read()
