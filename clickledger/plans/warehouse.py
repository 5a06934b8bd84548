"""Maintenance of the 16-column warehouse table: publish, merge, backfill and repair."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    try_divide,
    when,
)

from clickledger import defaults, schemas
from clickledger.functions.numbers import null_or_nan_to_zero
from clickledger.operators.dimensions import get_job_owners
from clickledger.operators.hourly import build_fact
from clickledger.operators.joins import join_lookup
from clickledger.operators.warehouse_layout import (
    WAREHOUSE_KEY,
    has_valid_hour,
    upsert_warehouse_rows,
    get_latest_rows,
    has_spend_mismatch,
    to_warehouse_schema,
)
from clickledger.sources.location import Location, read_table, read_tables
from clickledger.sources.stored_table import StoredTable
from clickledger.sources.targets import open_target
from clickledger.workspace import cached, materialize, make_unique_path


def open_warehouse_store(spark: SparkSession, path: str) -> StoredTable:
    """Open the warehouse table, partitioned by date."""
    return StoredTable(spark, path, schemas.WAREHOUSE_EVENTS, by_date="dates")


def fresh_rows(tracking: DataFrame, jobs: DataFrame) -> DataFrame:
    """Build the hourly fact from the event log and convert it to the warehouse schema."""
    return to_warehouse_schema(build_fact(tracking, get_job_owners(jobs)))


def publish_rows(
    new_rows: DataFrame, target: Location, *, target_assigns_ids: bool = False
) -> None:
    """Append rows to a database or stored table in one commit, with ids above its current maximum.

    The ids are unique but not consecutive, so tasks need no coordination. Set
    ``target_assigns_ids`` for an existing database table with an auto-increment ``id``.
    """
    rows = new_rows.drop("id") if target_assigns_ids else new_rows
    table = open_target(rows.sparkSession, target, schemas.like(rows.schema))
    table.create_if_absent()
    if not target_assigns_ids:
        table = table.pinned()
        (max_id,) = table.read().agg(F.max("id")).first()
        # Sort so that id assignment is deterministic across task retries.
        sorted_rows = rows.sortWithinPartitions(*WAREHOUSE_KEY)
        rows = sorted_rows.withColumn(
            "id", monotonically_increasing_id() + (max_id or 0) + 1
        )
    table.append(rows)


def merge_into_warehouse(store: StoredTable, new_rows: DataFrame) -> DataFrame:
    """Upsert hourly rows in one commit, rewriting only the affected date partitions.

    Returns the whole merged table with each row's ``action``.
    """
    store = store.pinned()
    existing = store.read()
    with cached(new_rows):
        dates = list(store.rows_per_date(new_rows))
        merged = materialize(upsert_warehouse_rows(store.read(dates), new_rows))
    store.replace_dates(merged, dates)
    unaffected = existing.filter(col("dates").isNull() | ~col("dates").isin(*dates))
    return merged.unionByName(unaffected.withColumn("action", lit("kept")))


def backfill_dates(
    store: StoredTable, new_rows: DataFrame, start_date: date, end_date: date
) -> None:
    """Overwrite the partitions from ``start_date`` through ``end_date`` with their new rows.

    A date with no new rows ends up empty. Other partitions are neither read nor rewritten, and an
    interrupted backfill leaves the table unchanged until it is rerun.
    """
    if end_date < start_date:
        raise ValueError(
            f"The range ends on {end_date}, before it starts on {start_date}"
        )
    dates = [
        start_date + timedelta(days) for days in range((end_date - start_date).days + 1)
    ]
    store.replace_dates(
        new_rows.filter(col("dates").between(start_date, end_date)), dates
    )


def repair_rows(warehouse: DataFrame, jobs: DataFrame, folder: str) -> DataFrame:
    """Enforce the fact's invariants on the warehouse, write it to ``folder/rows`` and return it.

    Keeps the latest row per key and takes ``company_id`` from the job; rows with an unknown job
    keep their company. Spend is the amount actually paid, so an inconsistent mean bid is recomputed
    from it. Superseded and unrepairable rows (invalid hour, or spend without clicks) are written
    unchanged to ``folder/quarantine``.
    """
    spark = warehouse.sparkSession
    mean_bid = when(
        has_spend_mismatch(), try_divide(null_or_nan_to_zero("spend_hour"), "clicks")
    )
    store = open_warehouse_store(spark, f"{folder}/rows")
    valid_rows = (
        get_latest_rows(warehouse.filter(has_valid_hour()))
        .withColumn("bid_set", mean_bid.otherwise(col("bid_set")))
        .filter(~has_spend_mismatch())
    )
    owners = get_job_owners(jobs).select("job_id", struct("company_id").alias("job"))
    company_id = when(isnull("job"), col("company_id")).otherwise(col("job.company_id"))
    store.replace(
        join_lookup(valid_rows, owners, "job_id").withColumn("company_id", company_id)
    )
    quarantine = StoredTable(spark, f"{folder}/quarantine", schemas.WAREHOUSE_EVENTS)
    quarantine.replace(warehouse.join(store.read(), "id", "left_anti"))
    return store.read()


def publish_warehouse_events(
    spark: SparkSession, data_dir: str, target: Location | None = None
) -> DataFrame:
    """Publish the log's hourly fact to ``target`` (a new table by default) and read it back."""
    target = target or Location(make_unique_path(spark, "published"))
    publish_rows(fresh_rows(*read_tables(spark, data_dir, "tracking", "job")), target)
    return open_target(spark, target, schemas.WAREHOUSE_EVENTS).read()


def upsert_warehouse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log's hourly fact into a stored copy of the warehouse table."""
    new_rows = fresh_rows(*read_tables(spark, data_dir, "tracking", "job"))
    return merge_into_warehouse(_copy_warehouse_table(spark, data_dir), new_rows)


def backfill_warehouse_dates(
    spark: SparkSession,
    data_dir: str,
    start_date: date = defaults.BACKFILL_START_DATE,
    end_date: date = defaults.BACKFILL_END_DATE,
) -> DataFrame:
    """Backfill a date range from the event log into a stored copy of the warehouse table."""
    store = _copy_warehouse_table(spark, data_dir)
    backfill_dates(
        store,
        fresh_rows(*read_tables(spark, data_dir, "tracking", "job")),
        start_date,
        end_date,
    )
    return store.read()


def repair_warehouse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a repaired copy of the warehouse table with one consistent row per hourly key."""
    tables = read_tables(spark, data_dir, "warehouse_events", "job")
    return repair_rows(*tables, make_unique_path(spark, "repaired-warehouse"))


def _copy_warehouse_table(spark: SparkSession, data_dir: str) -> StoredTable:
    store = open_warehouse_store(spark, make_unique_path(spark, "warehouse"))
    store.replace(read_table(spark, data_dir, "warehouse_events"))
    return store
