"""Approximate top-k placements by clicks, computed with a fixed-size frequent-items sketch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    concat_ws,
    count,
    desc,
    inline,
    lit,
    min_by,
    pmod,
    row_number,
    size,
    split,
    xxhash64,
)

from clickledger.functions.funnel import CLICK
from clickledger.operators.events import PLACEMENT_KEY, funnel_events
from clickledger.sketches.shards import with_shard
from clickledger.sources.location import read_table
from clickledger.workspace import materialize

# Sizes the sketch at 2^17 counters, keeping the count error below 0.00003 of total clicks.
MAX_TRACKED_PLACEMENTS = 98_000

# An incomplete top-k is padded by sampling one placement from each of k * this many hash buckets.
_BUCKETS_PER_RANK = 64


def estimate_top_placements(
    tracking: DataFrame, k: int = 20, tracked: int = MAX_TRACKED_PLACEMENTS
) -> DataFrame:
    """Return the top ``k`` placements by clicks, with estimated counts and the exact total.

    The sketch only reports placements whose counts exceed its error bound. If traffic is so uniform
    that fewer than ``k`` do, the rest are interchangeable within that bound, so a bounded sample of
    them is counted exactly to complete the result.
    """
    events = funnel_events(tracking, CLICK)
    clicks = events.select(_placement_item())
    sketch_size = lit(tracked)
    merged_sketch = call_function("approx_top_k_combine", col("summary"), sketch_size)
    estimates = materialize(
        with_shard(clicks)
        .groupBy("shard")
        .agg(
            call_function("approx_top_k_accumulate", col("item"), sketch_size).alias(
                "summary"
            ),
            count("*").alias("clicks"),
        )
        .groupBy(col("shard").isNotNull())
        .agg(
            call_function("approx_top_k_estimate", merged_sketch, lit(k)).alias("top"),
            F.sum("clicks").alias("total"),
        )
    )
    count_sum = aggregate("top.count", lit(0).cast("bigint"), lambda acc, x: acc + x)
    num_items, top_clicks, total_clicks = estimates.select(
        size("top"), count_sum, "total"
    ).first() or (0, 0, 0)
    counts = estimates.select(inline("top"))
    if num_items < k and top_clicks != total_clicks:
        candidates = _sample_one_per_bucket(events, _BUCKETS_PER_RANK * k).union(
            counts.select("item")
        )
        counts = (
            clicks.join(broadcast(candidates), "item", "left_semi")
            .groupBy("item")
            .count()
        )

    key_cols = [
        split("item", "/")[i].cast("bigint").alias(name)
        for i, name in enumerate(PLACEMENT_KEY)
    ]
    sort_cols = [desc("clicks"), *PLACEMENT_KEY]
    top_k = (
        counts.select(*key_cols, col("count").alias("clicks"))
        .orderBy(*sort_cols)
        .limit(k)
    )
    return top_k.select(
        row_number().over(Window.orderBy(*sort_cols)).alias("pair_rank"),
        "*",
        lit(total_clicks).cast("bigint").alias("total_clicks"),
    )


def approx_heavy_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top 20 (job, publisher) pairs by clicks."""
    return estimate_top_placements(read_table(spark, data_dir, "tracking"))


def _placement_item() -> Column:
    return concat_ws("/", *PLACEMENT_KEY).alias("item")


def _sample_one_per_bucket(events: DataFrame, num_buckets: int) -> DataFrame:
    key_hash = xxhash64(*PLACEMENT_KEY)
    min_hash_cols = [min_by(name, key_hash).alias(name) for name in PLACEMENT_KEY]
    return (
        events.groupBy(pmod(key_hash, lit(num_buckets)))
        .agg(*min_hash_cols)
        .select(_placement_item())
    )
