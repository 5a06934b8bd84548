"""Approximate distinct jobs per publisher over any date range, from stored HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)
from pyspark.sql.types import BinaryType

from clickledger import schemas
from clickledger.functions import clock
from clickledger.operators.events import event_date, funnel_events
from clickledger.sources.location import read_table
from clickledger.sources.stored_table import StoredTable
from clickledger.workspace import make_unique_path

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_PRECISION = 14

DAILY_SKETCHES = schemas.build_schema(
    publisher_id=schemas.BIGINT,
    event_date=schemas.DATE,
    event_count=schemas.BIGINT,
    jobs=BinaryType(),
)


def build_daily_sketches(tracking: DataFrame) -> DataFrame:
    """Compute the exact event count and an HLL sketch of job IDs per publisher and day."""
    job_sketch = hll_sketch_agg("job_id", _PRECISION)
    return (
        funnel_events(tracking.filter(col("job_id") != 0))
        .groupBy("publisher_id", event_date())
        .agg(count("*").alias("event_count"), job_sketch.alias("jobs"))
    )


def estimate_jobs_per_period(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct jobs by day, week (starting Monday) and overall."""
    day = col("event_date")
    period_starts = {
        "day": day,
        "week": clock.truncate_to_week(day),
        "all": lit(None).cast("date"),
    }
    return (
        daily_sketches.withColumns(period_starts)
        .unpivot(daily_sketches.columns, list(period_starts), "grain", "start")
        .groupBy("publisher_id", "grain", "start")
        .agg(
            coalesce("start", F.min(day)).alias("period_start"),
            F.sum("event_count").alias("event_count"),
            hll_sketch_estimate(hll_union_agg("jobs")).alias("active_jobs"),
        )
        .drop("start")
    )


def approx_active_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily sketches and use them to estimate distinct active jobs per publisher."""
    sketch_table = StoredTable(
        spark, make_unique_path(spark, "job-summaries"), DAILY_SKETCHES
    )
    sketch_table.replace(build_daily_sketches(read_table(spark, data_dir, "tracking")))
    return estimate_jobs_per_period(sketch_table.read())
