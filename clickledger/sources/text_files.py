"""Read text files with line numbers, for loads that must account for every line.

Large files are split into blocks and read by many tasks. Lines within a block are read in order,
so a per-block offset converts read order to line numbers without sorting the lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
    when,
    zeroifnull,
)

from clickledger import schemas
from clickledger.operators.csv_lines import CsvColumn, is_data_line, with_parsed_fields
from clickledger.sources.files import SharedPath
from clickledger.sources.location import FILE_STREAM_OPTIONS, Location
from clickledger.workspace import cached, materialize, scratch_folder

_BLOCK_COLUMNS = ["file_path", "file_block_start"]


@dataclass(frozen=True)
class ParsedFiles:
    """Parse results, excluding headers: typed rows with ``file_name``, and malformed lines."""

    valid: DataFrame
    rejected: DataFrame
    valid_lines: int
    rejected_lines: int


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read every ``line`` at ``path``, including blank lines, with block metadata."""
    return _with_block_metadata(spark.read.text(path, recursiveFileLookup=True))


def stream_text(spark: SparkSession, source: Location) -> DataFrame:
    """Stream files as they arrive in a directory, with the same schema as :func:`scan_text`."""
    reader = spark.readStream.options(**{**FILE_STREAM_OPTIONS, **source.options})
    return _with_block_metadata(reader.text(source.path, recursiveFileLookup=True))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read ``path`` into rows of ``file_name``, ``line_no`` and ``line``."""
    lines = materialize(_with_read_order(scan_text(spark, path)))
    return _numbered(lines, materialize(_compute_block_offsets(lines, path)))


@contextmanager
def parsed_files(
    scanned: DataFrame, path: str, columns: tuple[CsvColumn, ...]
) -> Iterator[ParsedFiles]:
    """Read and parse the text scanned from ``path`` once, keeping raw text only if malformed."""
    is_valid = col("is_valid")
    typed = with_parsed_fields(_with_read_order(scanned), columns)
    with (
        cached(typed.withColumn("line", when(~is_valid, col("line")))) as parsed,
        scratch_folder(scanned.sparkSession, "line-numbers") as scratch_dir,
    ):
        first_line_valid = min_by(is_valid, "read_order").alias("opens")
        validity_aggs = count_if(is_valid).alias("valid"), first_line_valid
        blocks = materialize(
            _compute_block_offsets(parsed, path, *validity_aggs), scratch_dir
        )
        is_first_block = col("file_block_start") == 0
        line_count, valid_line_count, header_count, valid_header_count = blocks.agg(
            *[zeroifnull(F.sum(name)) for name in ("lines", "valid")],
            count_if(is_first_block),
            count_if(is_first_block & col("opens")),
        ).first()

        valid_df = parsed.filter(is_valid)
        if valid_header_count:
            header_keys = blocks.select(
                *_BLOCK_COLUMNS, (1 - col("offset")).alias("read_order")
            )
            valid_df = valid_df.join(header_keys, header_keys.columns, "left_anti")
        file_name = _relative_file_path(SharedPath(scanned.sparkSession, path)).alias(
            "file_name"
        )
        yield ParsedFiles(
            valid_df.select(file_name, *[column.name for column in columns]),
            _numbered(parsed.filter(~is_valid), blocks).filter(is_data_line()),
            valid_line_count - valid_header_count,
            line_count - header_count - (valid_line_count - valid_header_count),
        )


def _with_block_metadata(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        *[f"_metadata.{name}" for name in _BLOCK_COLUMNS], "value AS line"
    )


def _with_read_order(scanned: DataFrame) -> DataFrame:
    return scanned.withColumn("read_order", monotonically_increasing_id())


def _compute_block_offsets(
    lines: DataFrame, path: str, *extra_aggs: Column
) -> DataFrame:
    """Compute each block's ``file_name``, line count and ``offset`` from read order to line number.

    ``lines`` must be cached or materialized, because a rescan may use different block boundaries.
    """
    running_total = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    return (
        lines.groupBy(*_BLOCK_COLUMNS)
        .agg(
            count("*").alias("lines"),
            F.max("read_order").alias("last_read"),
            *extra_aggs,
        )
        .withColumn(
            "file_name", _relative_file_path(SharedPath(lines.sparkSession, path))
        )
        .withColumn("offset", running_total - col("last_read"))
    )


def _numbered(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    line_no = col("read_order") + col("offset")
    return (
        lines.join(blocks, _BLOCK_COLUMNS)
        .withColumn("line_no", line_no)
        .select(*schemas.FILE_LINES.names)
    )


def _relative_file_path(root: SharedPath) -> Column:
    """Return the ``file_path`` URI relative to ``root``, or its base name if it is the root."""
    decoded = url_decode(replace("file_path", lit("+"), lit("%2B")))
    relative = regexp_extract(decoded, f"{re.escape(root.absolute_path())}/(.+)", 1)
    return when(relative != "", relative).otherwise(substring_index(decoded, "/", -1))
