"""Running aggregates over ordered groups that are too large for one task.

A window processes each group in a single task. This module splits each group into consecutive
slices instead, applies the window per slice, and combines the result with one summary row that
aggregates all preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from clickledger.workspace import materialize

_NUMBERING_SLICES = 16_384


class RunningAggregate(NamedTuple):
    """An input column, its aggregate function, and a combiner for two nullable partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a cumulative sum, which is 0 before the first row."""
    return RunningAggregate(value, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b))


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def running_max(value: Column) -> RunningAggregate:
    """Define a cumulative maximum. For a struct led by the sort key, this is the latest value."""
    return RunningAggregate(value, F.max, greatest)


def with_running_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
    slice_by: Column,
    include_current: bool = True,
) -> DataFrame:
    """Add running ``aggregates``, partitioned by ``keys`` and sorted by ``order``.

    ``slice_by`` must be non-decreasing in ``order``, such as a date when sorting by timestamp.
    Neither it nor the keys may be null. ``df`` is read twice, so materialize it if it is expensive.
    """
    slice_key = [*keys, "_slice"]
    sliced = df.withColumn("_slice", slice_by)
    frame_start = Window.unboundedPreceding
    prior_slices_window = (
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(frame_start, -1)
    )
    within_slice_window = (
        Window.partitionBy(*slice_key)
        .orderBy(*order)
        .rowsBetween(frame_start, Window.currentRow if include_current else -1)
    )

    slice_aggs = []
    prefix_exprs = {}
    result_exprs = {}
    for name, (value, aggregate, combine) in aggregates.items():
        prefix_column = f"_carried_{name}"
        slice_aggs.append(aggregate(value).alias(prefix_column))
        prefix_exprs[prefix_column] = aggregate(col(prefix_column)).over(
            prior_slices_window
        )
        result_exprs[name] = combine(
            col(prefix_column), aggregate(value).over(within_slice_window)
        )

    prefix_df = sliced.groupBy(*slice_key).agg(*slice_aggs).withColumns(prefix_exprs)
    return (
        sliced.join(prefix_df, slice_key)
        .withColumns(result_exprs)
        .drop("_slice", *prefix_exprs)
    )


def with_range_slices(df: DataFrame, *order: str) -> DataFrame:
    """Split into roughly equal range partitions by ``order``, adding the partition ID as ``slice``.

    Use this when no calendar unit bounds the slice size. Range boundaries are sampled, so the
    result is materialized to give all downstream steps the same slices.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn("slice", spark_partition_id())
    )


def with_row_numbers(
    df: DataFrame, order: Sequence[str], scratch_dir: str
) -> DataFrame:
    """Add a zero-based row ``number`` by ``order``, and materialize under ``scratch_dir``."""
    id_columns = {
        "_task": spark_partition_id(),
        "number": monotonically_increasing_id(),
    }
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    with_ids = materialize(ordered.withColumns(id_columns), scratch_dir)
    offset = F.max("number") + 1 - F.sum(count("*")).over(Window.orderBy("_task"))
    partition_offsets = broadcast(with_ids.groupBy("_task").agg(offset.alias("_gap")))
    numbered = with_ids.join(partition_offsets, "_task").withColumn(
        "number", expr("number - _gap")
    )
    return materialize(numbered.drop("_task", "_gap"), scratch_dir)


def with_positions(
    df: DataFrame, unique_key: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based ``position`` per group, in an order determined only by the keys."""
    return with_running_aggregates(
        df,
        {"position": running_sum(lit(1))},
        keys=within,
        order=[unique_key],
        slice_by=pmod(xxhash64(unique_key), lit(_NUMBERING_SLICES)),
        include_current=False,
    )
