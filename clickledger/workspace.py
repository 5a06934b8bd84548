"""Materialize intermediate results so they survive executor loss.

Results are written under the shared directory set by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from clickledger.sources.files import SharedPath


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local_master(sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickledger-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, parent_dir: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and return a DataFrame backed by the written files.

    This truncates the lineage and gives the optimizer accurate size statistics, which it uses to
    decide whether to broadcast.
    """
    spark = rows.sparkSession
    path = f"{parent_dir or get_shared_root(spark)}/rows-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary directory for a job's intermediate results and delete it on exit."""
    folder = SharedPath(spark, make_unique_path(spark, label))
    folder.filesystem.mkdirs(folder.handle)
    try:
        yield folder.uri
    finally:
        folder.filesystem.delete(folder.handle, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions until exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _is_local_master(master: str) -> bool:
    return bool(re.fullmatch(r"local|local(-cluster)?\[.*\]", master))
