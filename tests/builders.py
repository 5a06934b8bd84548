"""Builders for small, hand-written test tables. Columns omitted from a row default to null."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickledger import schemas
from clickledger.functions.clock import utc

UUID_EPOCH = datetime(1582, 10, 15, tzinfo=timezone.utc)
FACT_HEADER = ",".join(schemas.HOURLY_FACT.names)

_node_counter = itertools.count(1)


def make_time_uuid(
    timestamp: str | datetime, node: int | None = None, extra_ticks: int = 0
) -> str:
    """Build a version 1 UUID for a UTC timestamp using the standard library."""
    ticks = (utc(timestamp) - UUID_EPOCH) // timedelta(
        microseconds=1
    ) * 10 + extra_ticks
    time_fields = (ticks & 0xFFFFFFFF, (ticks >> 32) & 0xFFFF, ticks >> 48)
    return str(
        uuid.UUID(fields=(*time_fields, 0, 0, node or next(_node_counter)), version=1)
    )


def make_event(
    timestamp: str | datetime, kind: str | None = "click", **columns: object
) -> dict:
    """Build a tracking row, defaulting to job 7, publisher 1 and no ingestion lag."""
    return {
        "create_time": make_time_uuid(timestamp),
        "ts": utc(timestamp),
        "custom_track": kind,
        "bid": 1.0,
        "job_id": 7,
        "publisher_id": 1,
        "campaign_id": 4,
        "group_id": 2,
        **columns,
    }


def make_file_lines(file_name: str, *lines: str) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_data_dir(folder: Path, **tables: Iterable[dict]) -> str:
    """Write each table as a Parquet file in ``folder`` and return the directory path."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            _to_arrow_table(schemas.TABLES[name], rows), folder / f"{name}.parquet"
        )
    return str(folder)


def _to_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
