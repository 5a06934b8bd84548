"""Setup jobs that populate a data directory from CSV exports or the operational database."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    count,
    expr,
    lit,
    posexplode,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField

from clickledger import schemas
from clickledger.plans.warehouse import open_warehouse_store
from clickledger.sources.csv_files import read_export
from clickledger.sources.database import partition_by_id
from clickledger.sources.location import Location, table_location
from clickledger.sources.stored_table import StoredTable


def import_tables(
    spark: SparkSession, exports: Mapping[str, str], data_dir: str
) -> DataFrame:
    """Load each export into a typed table in ``data_dir``, and profile the loaded columns.

    ``exports`` maps table names to CSV paths. An import overwrites the table, so it is idempotent.
    The tables load concurrently, which keeps the cluster busy when most are small.
    """

    def load_table(name: str) -> DataFrame:
        table = _open_folder_table(spark, data_dir, name)
        table.replace(read_export(spark, exports[name], table.schema))
        return table.read()

    # Each thread gets its own copy of the caller's job group, so the import can be cancelled.
    in_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(in_job_group(load_table), name) for name in exports
        }
    return profile_columns({name: future.result() for name, future in futures.items()})


def copy_table(
    spark: SparkSession,
    source: Location,
    data_dir: str,
    name: str,
    num_connections: int = 8,
) -> None:
    """Overwrite the relational table ``name`` in ``data_dir`` with the rows from ``source``."""
    table = _open_folder_table(spark, data_dir, name)
    table.replace(
        partition_by_id(spark, source, "id", num_connections).read(spark, table.schema)
    )


def import_events(spark: SparkSession, path: str, event_table: Location) -> None:
    """Append a CSV dump of raw events to the event table, including duplicates and invalid rows."""
    event_table.append(read_export(spark, path, schemas.TRACKING))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts per column, plus total code points for strings.

    Each table is read once. Cells are pre-aggregated by value, which distributes a column across
    all tasks and combines its frequent values before the shuffle.
    """
    cells = [
        _unpivot_cells(table_index, df)
        for table_index, df in enumerate(tables.values())
    ]
    value, frequency = col("value"), col("rows")
    column_stats = (
        reduce(DataFrame.union, cells)
        .groupBy("table", "column", value)
        .agg(F.sum("weight").alias("rows"))
        .groupBy("table", "column")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(value.isNull(), frequency)).alias("null_count"),
            count(value).alias("distinct_count"),
            zeroifnull(F.sum(char_length(value) * frequency)).alias("length"),
        )
    )

    def get_column_property(getter: Callable[[StructField], object]) -> Column:
        properties = [
            [getter(column) for column in table.schema] for table in tables.values()
        ]
        return lit(properties)[col("table")][col("column")]

    is_string = get_column_property(lambda column: column.dataType == schemas.STRING)
    return column_stats.select(
        lit(list(tables))[col("table")].alias("table_name"),
        get_column_property(lambda column: column.name).alias("column_name"),
        "row_count",
        "null_count",
        "distinct_count",
        when(is_string, col("length")).alias("text_length"),
    )


def _open_folder_table(spark: SparkSession, data_dir: str, name: str) -> StoredTable:
    """The warehouse table is stored by date, ready for merges and backfills."""
    path = table_location(data_dir, name).path
    if name == "warehouse_events":
        return open_warehouse_store(spark, path)
    return StoredTable(spark, path, schemas.RELATIONAL_TABLES[name])


def _unpivot_cells(table_index: int, df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, keyed by table and column index, which are cheaper than names.

    A zero-weight row of nulls ensures that the columns of an empty table still appear.
    """
    placeholder = df.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("weight")
    )
    weighted = df.withColumn("weight", lit(1)).unionByName(
        placeholder, allowMissingColumns=True
    )
    string_exprs = ", ".join(map(_canonical_text_sql, df.schema))
    cells = posexplode(expr(f"array({string_exprs})")).alias("column", "value")
    return weighted.select(lit(table_index).alias("table"), "weight", cells)


def _canonical_text_sql(column: StructField) -> str:
    """Return SQL for a string cast that preserves equality and distinctness in any time zone."""
    value = f"`{column.name}`"
    if column.dataType == schemas.TIMESTAMP:
        value = f"unix_micros({value})"
    elif column.dataType == schemas.DOUBLE:
        value = f"if({value} = 0, 0, {value})"
    return f"CAST({value} AS STRING)"
