"""Merge overlapping or nearby intervals (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence, when

from clickledger.functions import clock
from clickledger.functions.numbers import sum_columns


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    metric_columns: Sequence[str],
    max_gap: int,
    slice_length: int = clock.HOUR,
) -> DataFrame:
    """Merge each key's intervals (``first``, ``last``) that are at most ``max_gap`` apart.

    ``metric_columns`` are summed per merged interval. Time slices are merged in parallel to spread
    a hot key over many tasks. A second pass merges only the intervals near slice boundaries.
    """
    first_slice = clock.period_index(col("first"), slice_length)
    last_slice = clock.period_index(col("last"), slice_length)
    # An interval is replicated to every slice it covers, so count its metrics only in the first.
    first_slice_metrics = {
        name: when(col("slice") == first_slice, col(name)).otherwise(0)
        for name in metric_columns
    }
    exploded = intervals.withColumn("slice", explode(sequence(first_slice, last_slice)))
    merged_by_slice = _merge_within(
        exploded.withColumns(first_slice_metrics),
        [*keys, "slice"],
        metric_columns,
        max_gap,
    )

    lookback_slice = clock.period_index(col("first") - max_gap, slice_length)
    lookahead_slice = clock.period_index(col("last") + max_gap, slice_length)
    interior_slice = when(lookback_slice == lookahead_slice, col("slice"))
    regrouped = merged_by_slice.withColumn("slice", interior_slice)
    return _merge_within(regrouped, [*keys, "slice"], metric_columns, max_gap).drop(
        "slice"
    )


def _merge_within(
    intervals: DataFrame,
    keys: Sequence[str],
    metric_columns: Sequence[str],
    max_gap: int,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("first")
    prev_max_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_run_start = prev_max_end.isNull() | (col("first") - prev_max_end > max_gap)
    run_start = F.max("opening").over(window.rowsBetween(Window.unboundedPreceding, 0))
    return (
        intervals.withColumn("opening", when(is_run_start, col("first")))
        .withColumn("first", run_start)
        .groupBy(*keys, "first")
        .agg(F.max("last").alias("last"), *sum_columns(*metric_columns))
    )
