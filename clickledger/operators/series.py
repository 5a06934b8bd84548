"""Gap filling for sparse time series."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lead,
    least,
    sequence,
    when,
)

SLICE_STEPS = 8192


def fill_series_gaps(
    totals: DataFrame,
    key: str,
    step_column: str,
    metric_columns: Sequence[str],
    lookback: int,
    window_exprs: Callable[[WindowSpec], Mapping[str, Column]],
    slice_steps: int = SLICE_STEPS,
) -> DataFrame:
    """Fill missing steps between each key's first and last, and add trailing window columns.

    ``totals`` has one row per key and integer step. Added rows have ``metric_columns`` set to 0 and
    other columns forward-filled. ``window_exprs`` receives the ordered window and may look back up
    to ``lookback`` rows. The series is built in slices that overlap by that many rows, so the gap
    to an outlier timestamp centuries away is spread over many tasks.
    """
    next_step = lead(step_column).over(Window.partitionBy(key).orderBy(step_column))
    first = col(step_column)
    last = col("_last")
    slice_start = col("_slice") * slice_steps
    slices = sequence(
        floor(first / slice_steps), floor((last + lookback) / slice_steps)
    )
    steps = sequence(
        greatest(first, slice_start - lookback),
        least(last, slice_start + slice_steps - 1),
    )
    # Slices are tiny until exploded, so adaptive execution must not coalesce their partitions.
    num_partitions = int(totals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        totals.withColumn("_last", coalesce(next_step - 1, first))
        .withColumn("_slice", explode(slices))
        .repartition(num_partitions, key, "_slice")
        .withColumn("_step", explode(steps))
        .withColumns(
            {
                c: when(col("_step") == first, col(c)).otherwise(0)
                for c in metric_columns
            }
        )
        .withColumn(step_column, col("_step").cast(totals.schema[step_column].dataType))
        .withColumns(
            dict(window_exprs(Window.partitionBy(key, "_slice").orderBy(step_column)))
        )
        .filter(col(step_column) >= slice_start)
        .drop("_last", "_slice", "_step")
    )
