"""Convert, validate and upsert hourly facts in the relational warehouse's 16-column schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, zeroifnull

from clickledger import schemas
from clickledger.functions.numbers import null_or_nan_to_zero, nan_to_null
from clickledger.operators.events import EVENT_ID_COLUMNS
from clickledger.operators.joins import join_aggregate

WAREHOUSE_KEY = (*EVENT_ID_COLUMNS, "dates", "hours")

WAREHOUSE_COLUMN_MAPPING = {
    "Date": "dates",
    "Hour": "hours",
    "unqualified": "disqualified_application",
    "qualified": "qualified_application",
}

# Amounts within half a cent are considered equal.
SPEND_TOLERANCE = 0.005


def to_warehouse_schema(fact: DataFrame) -> DataFrame:
    """Rename and reorder fact columns. The target assigns ``id``; impressions are not tracked."""
    null_bigint = lit(None).cast("bigint")
    return (
        fact.withColumnsRenamed(WAREHOUSE_COLUMN_MAPPING)
        .withColumns({"id": null_bigint, "impressions": null_bigint})
        .select(*schemas.WAREHOUSE_EVENTS.names)
    )


def to_fact_schema(warehouse: DataFrame) -> DataFrame:
    """Convert warehouse rows to the fact schema, filling null ids and metrics with 0."""
    renamed = warehouse.withColumnsRenamed(
        {new: old for old, new in WAREHOUSE_COLUMN_MAPPING.items()}
    )
    return renamed.fillna(0, subset=schemas.HOURLY_METRICS.names).select(
        *schemas.HOURLY_FACT.names
    )


def has_valid_hour() -> Column:
    """Return whether the row has a date and an hour from 0 to 23. Never null."""
    return col("dates").isNotNull() & col("hours").between(0, 23).eqNullSafe(True)


def has_spend_mismatch() -> Column:
    """Return whether spend differs from clicks times mean bid (null and NaN as 0). Never null."""
    abs_diff = F.abs(
        null_or_nan_to_zero("spend_hour")
        - zeroifnull("clicks") * null_or_nan_to_zero("bid_set")
    )
    return (nan_to_null(abs_diff) > SPEND_TOLERANCE).eqNullSafe(True)


def natural_key() -> Column:
    """Return the six-column natural key of an hourly row as a struct, treating null ids as 0."""
    ids = [zeroifnull(name).alias(name) for name in EVENT_ID_COLUMNS]
    return struct(*ids, "dates", "hours")


def get_latest_rows(warehouse: DataFrame) -> DataFrame:
    """Deduplicate by natural key, keeping the row with the highest id."""
    latest = warehouse.groupBy(natural_key()).agg(
        max_by(struct("*"), "id").alias("newest")
    )
    return latest.select("newest.*")


def upsert_warehouse_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert by natural key, replacing all matching rows and recording the outcome in ``action``.

    An ``updated`` row takes the highest id among those it replaces, an ``inserted`` row has no id
    yet, and unmatched existing rows are ``kept`` unchanged.
    """
    existing, incoming = (
        df.withColumn("key", natural_key()) for df in (existing, incoming)
    )
    existing_ids = existing.groupBy("key").agg(
        F.max("id").alias("id"), lit("updated").alias("action")
    )
    upserted = (
        incoming.drop("id")
        .join(existing_ids, "key", "left")
        .fillna({"action": "inserted"})
    )
    unchanged = join_aggregate(existing, incoming.select("key"), "key", "left_anti")
    merged = upserted.unionByName(unchanged.withColumn("action", lit("kept")))
    return merged.select(*schemas.WAREHOUSE_EVENTS.names, "action")
