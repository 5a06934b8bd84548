"""Helpers for running NumPy code on size-bounded Arrow batches in Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from clickledger.llm.arrays import run_start_mask, lengths_to_offsets, slice_by_weight
from clickledger.sources.files import SharedPath
from clickledger.workspace import materialize, make_unique_path

Batches = Iterator[pa.RecordBatch]
BatchFunction = Callable[[pa.RecordBatch], pa.RecordBatch]

# Limit the text per batch, since intermediate arrays are many times larger than their input.
BATCH_BYTES = 1 << 20


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the session's Python workers, even if not installed there."""
    _ship_once(spark.sparkContext)


@lru_cache(maxsize=1)
def _ship_once(context: SparkContext) -> None:
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return  # Imported from an archive that spark-submit has already distributed.
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    spark = SparkSession.active()
    path = SharedPath(spark, f"{make_unique_path(spark, package_dir.name)}.zip")
    stream = path.filesystem.create(path.handle, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    context.addPyFile(path.uri)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this library to the workers and apply ``func`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame, func: BatchFunction, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Apply ``func`` to batches with at most ``batch_bytes`` of ``text``, or one oversized row."""

    def process_partition(batches: Batches) -> Batches:
        return map(func, split_text_batches(batches, batch_bytes))

    return map_batches(df, process_partition, schema)


def map_groups(
    df: DataFrame,
    group_col: str,
    func: BatchFunction,
    schema: str,
    batch_bytes: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, flushed once ``text`` reaches ``batch_bytes``.

    Unlike ``applyInArrow``, this makes one call per batch, however small the groups are. The
    caller must ensure that every group fits in a task. If ``num_partitions`` is omitted, adaptive
    query execution chooses the partition count.
    """

    def process_partition(batches: Batches) -> Batches:
        return map(func, _rebatch_by_group(batches, group_col, batch_bytes))

    partitioned_df = (
        df.repartition(num_partitions, group_col)
        if num_partitions
        else df.repartition(group_col)
    )
    return map_batches(
        partitioned_df.sortWithinPartitions(group_col), process_partition, schema
    )


def text_lengths(column: pa.Array) -> np.ndarray:
    return pc.binary_length(column).fill_null(0).to_numpy()


def split_text_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Batches:
    for batch in batches:
        for row_slice in slice_by_weight(text_lengths(batch["text"]), batch_bytes):
            yield batch[row_slice]


def _rebatch_by_group(batches: Batches, group_col: str, batch_bytes: int) -> Batches:
    buffer, buffered_bytes, last_key = [], 0, None
    for batch in filter(len, batches):
        group_keys = batch[group_col].to_numpy()
        is_group_start = run_start_mask(group_keys)
        is_group_start[0] = group_keys[0] != last_key
        byte_offsets = lengths_to_offsets(text_lengths(batch["text"]))
        start = 0
        for boundary in np.flatnonzero(is_group_start).tolist():
            if (
                buffered_bytes + byte_offsets[boundary] - byte_offsets[start]
                >= batch_bytes
            ):
                yield pa.concat_batches([*buffer, batch[start:boundary]])
                buffer, buffered_bytes, start = [], 0, boundary
        buffer.append(batch[start:])
        buffered_bytes += byte_offsets[-1] - byte_offsets[start]
        last_key = group_keys[-1]
    if buffer:
        yield pa.concat_batches(buffer)


def materialize_and_free_shuffle(
    df: DataFrame, parent_dir: str | None = None
) -> DataFrame:
    """Materialize the result of a large shuffle, then trigger a JVM GC to free its shuffle files.

    Spark deletes shuffle files only after their plan is garbage collected, which by default can
    take up to 30 minutes.
    """
    materialized_df = materialize(df, parent_dir)
    df.sparkSession._jvm.System.gc()
    return materialized_df
