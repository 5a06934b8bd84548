"""Target tables for loads, backed by a database or by files."""

from __future__ import annotations

from typing import Any, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from clickledger.sources.csv_files import read_staged_fact
from clickledger.sources.database import DatabaseTable
from clickledger.sources.location import Location
from clickledger.sources.stored_table import CommitMetadata, StoredTable


class TargetTable(Protocol):
    """Interface for load targets, implemented by ``DatabaseTable`` and ``StoredTable``."""

    def create_if_absent(self) -> None: ...

    def pinned(self) -> TargetTable:
        """Return a view whose writes fail if another writer has committed since its creation."""

    def append(self, df: DataFrame, marks: CommitMetadata | None = None) -> None:
        """Atomically append ``df`` and record ``marks`` as commit metadata."""

    def mark(self, name: str, default: Any = None) -> Any: ...

    def read(self) -> DataFrame: ...


def open_target(
    spark: SparkSession,
    location: Location,
    schema: StructType,
    by_date: Column | None = None,
) -> TargetTable:
    """Open a JDBC location as a ``DatabaseTable`` or a Parquet location as a ``StoredTable``."""
    if location.format == "jdbc":
        return DatabaseTable(spark, location, schema)
    if location.format == "parquet":
        return StoredTable(spark, location.path, schema, by_date)
    raise ValueError(f"A load cannot commit as a whole to format {location.format!r}")


def load_staged_fact(
    spark: SparkSession,
    folder: str,
    table: TargetTable,
    marks: CommitMetadata,
    **labels: object,
) -> None:
    """Append a folder of staged fact files to ``table``, adding ``labels`` as literal columns.

    If there are no labels and the warehouse supports bulk loading, the load bypasses Spark.
    """
    if isinstance(table, DatabaseTable) and table.loads_files and not labels:
        table.load_files(folder, marks)
    else:
        label_cols = [lit(value).alias(name) for name, value in labels.items()]
        table.append(read_staged_fact(spark, folder).select("*", *label_cols), marks)
