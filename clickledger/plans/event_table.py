"""Event table maintenance: pre-load validation and deduplication by event key."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, lower, struct, when

from clickledger import defaults, schemas
from clickledger.functions import clock
from clickledger.functions.funnel import FUNNEL_TYPES, is_event_type
from clickledger.functions.numbers import is_finite
from clickledger.functions.timeuuid import uuid_to_epoch_seconds
from clickledger.operators.events import (
    INITIAL_CURSOR,
    has_valid_key,
    filter_by_write_time,
)
from clickledger.operators.joins import join_salted
from clickledger.operators.upserts import upsert
from clickledger.sources.location import Location, read_table
from clickledger.sources.stored_table import StoredTable
from clickledger.workspace import materialize, make_unique_path, scratch_folder

log = logging.getLogger(__name__)

VALIDATION_RULES = ("bad_uuid", "repeated_key", "unknown_type", "bad_bid", "bad_ts")

# Rows with the same key are compared on these columns in order, and the greatest is kept.
_PRECEDENCE_COLUMNS = (
    "ts",
    "bid",
    "campaign_id",
    "custom_track",
    "group_id",
    "job_id",
    "publisher_id",
)


@dataclass(frozen=True)
class ValidationResult:
    """The clean and quarantined rows from a validation, with the violation count per rule."""

    clean: DataFrame
    quarantine: DataFrame
    rule_counts: dict[str, int]


def validate_events(tracking: DataFrame, folder: str) -> ValidationResult:
    """Partition rows into ``folder/verdict=clean`` and ``folder/verdict=quarantine`` in one write.

    Quarantined rows list the rules they violate in ``reasons``. The folder must not exist yet.
    """
    spark = tracking.sparkSession
    with scratch_folder(spark, "repeated-keys") as scratch_dir:
        validated = _with_rejection_reasons(tracking, scratch_dir)
        verdict = when(col("reasons") == "", "clean").otherwise("quarantine")
        validated.withColumn("verdict", verdict).write.partitionBy("verdict").parquet(
            folder
        )

    written = Location(folder).read(
        spark, schemas.build_schema(validated.schema, verdict=schemas.STRING)
    )
    clean = written.filter("verdict = 'clean'").drop("verdict", "reasons")
    quarantine = written.filter("verdict = 'quarantine'").drop("verdict")
    count_exprs = [
        count_if(col("reasons").contains(rule)).alias(rule) for rule in VALIDATION_RULES
    ]
    rule_counts = quarantine.agg(*count_exprs).first().asDict()
    log.info("Quarantined rows per rule: %s", rule_counts)
    return ValidationResult(clean, quarantine, rule_counts)


def _with_rejection_reasons(tracking: DataFrame, scratch_dir: str) -> DataFrame:
    """Add a ``reasons`` column listing the rules each row violates.

    Only the keys are shuffled to find duplicates. The few duplicate keys are materialized, so that
    Spark knows their size and can usually broadcast them instead of shuffling the events.
    """
    keyed = tracking.withColumn("key", when(has_valid_key(), lower("create_time")))
    duplicate_keys = materialize(
        keyed.groupBy("key").count().filter(col("count") > 1), scratch_dir
    )
    joined = join_salted(keyed, duplicate_keys, "key", "left", counts=duplicate_keys)
    violations = {
        "bad_uuid": col("key").isNull(),
        "repeated_key": col("count").isNotNull(),
        "unknown_type": _is_not_true(is_event_type(*FUNNEL_TYPES)),
        "bad_bid": ~is_finite("bid") | (col("bid") < 0),
        "bad_ts": _is_not_true(col("ts") > clock.timestamp_literal(INITIAL_CURSOR)),
    }
    reasons = concat_ws(
        ",", *[when(violations[rule], rule) for rule in VALIDATION_RULES]
    )
    return joined.select(*tracking.columns, reasons.alias("reasons"))


def open_event_store(spark: SparkSession, path: str) -> StoredTable:
    """Open an event table partitioned by UUID date, so all writes of a key share a partition."""
    key_date = clock.date_from_epoch(uuid_to_epoch_seconds(col("create_time")))
    return StoredTable(spark, path, schemas.TRACKING, by_date=key_date)


def upsert_events(store: StoredTable, batch: DataFrame) -> None:
    """Upsert a batch, keeping only the latest write for each valid, lowercased key.

    Precedence depends only on row values, so the upsert is idempotent and batches may arrive in any
    order. Stored rows with other keys are neither shuffled nor rewritten.
    """
    writes = batch.filter(has_valid_key()).withColumn(
        "create_time", lower("create_time")
    )
    key_hour = clock.period_index(uuid_to_epoch_seconds(col("create_time")), clock.HOUR)
    store = store.pinned()
    with scratch_folder(store.spark, "writes") as scratch_dir:
        # Loading an empty table reads the batch only once, so it need not be materialized.
        if store.dates():
            writes = materialize(writes, scratch_dir)
        upsert(store, writes, ["create_time"], _get_latest_writes, key_hour)


def _get_latest_writes(stored: DataFrame, writes: DataFrame) -> DataFrame:
    latest_write = F.max(struct(*_PRECEDENCE_COLUMNS)).alias("winner")
    deduplicated = stored.unionByName(writes).groupBy("create_time").agg(latest_write)
    return deduplicated.select("create_time", "winner.*")


def validate_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the log and return the quarantined rows with their reasons."""
    tracking = read_table(spark, data_dir, "tracking")
    return validate_events(tracking, make_unique_path(spark, "validated")).quarantine


def upsert_tracking(
    spark: SparkSession, data_dir: str, cut: datetime = defaults.CURSOR
) -> DataFrame:
    """Upsert the rows written after ``cut``, then the rest, into a new table and return it."""
    tracking = read_table(spark, data_dir, "tracking")
    store = open_event_store(spark, make_unique_path(spark, "events"))
    upsert_events(store, filter_by_write_time(tracking, cut))
    upsert_events(
        store, tracking.filter(_is_not_true(col("ts") > clock.timestamp_literal(cut)))
    )
    return store.read()


def _is_not_true(condition: Column) -> Column:
    """Return true where the condition is false or null."""
    return ~condition.eqNullSafe(True)
