"""Staging area maintenance: file manifests, compaction and repair.

The functions take files as rows of ``file_name``, ``line_no`` and ``line``, which
``sources.text_files.read_lines`` produces from a folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, when

from clickledger import schemas
from clickledger.functions.digests import multiset_digest
from clickledger.operators.csv_lines import (
    STAGED_FACT_COLUMNS,
    is_data_line,
    parse_lines,
    valid_lines,
    with_parsed_fields,
)
from clickledger.operators.dimensions import get_job_owners
from clickledger.operators.hourly import reaggregate_metrics
from clickledger.operators.joins import join_lookup, join_aggregate
from clickledger.sources.location import read_table, read_tables
from clickledger.sources.stored_table import StoredTable
from clickledger.workspace import materialize, make_unique_path

COMPACTED_FACT = schemas.build_schema(schemas.HOURLY_FACT, pieces=schemas.BIGINT)


def parse_staged_rows(lines: DataFrame) -> DataFrame:
    """Parse staged lines into typed fact rows, dropping invalid lines."""
    return valid_lines(parse_lines(lines, STAGED_FACT_COLUMNS))


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Map each duplicate file to the first file by name with the same data lines, in any order.

    Files are compared by digest, which avoids sorting and pairwise comparison.
    """
    return _find_duplicates_by_digest(lines.groupBy("file_name").agg(_file_digest()))


def drop_duplicate_files(lines: DataFrame) -> DataFrame:
    """Drop the lines of duplicate files, keeping the first file by name."""
    return lines.join(
        materialize(find_duplicate_files(lines)), "file_name", "left_anti"
    )


def build_file_manifest(lines: DataFrame) -> DataFrame:
    """Summarize each file's line counts, date range, totals and the file it duplicates, if any."""
    is_loadable = is_data_line() & col("is_valid")
    file_stats = materialize(
        with_parsed_fields(lines, STAGED_FACT_COLUMNS)
        .groupBy("file_name")
        .agg(
            count_if(is_data_line()).alias("data_lines"),
            count_if(is_loadable).alias("loaded_lines"),
            count_if(is_data_line() & ~is_loadable).alias("rejected_lines"),
            F.min(when(is_loadable, col("Date"))).alias("first_date"),
            F.max(when(is_loadable, col("Date"))).alias("last_date"),
            F.sum(when(is_loadable, col("clicks")).otherwise(0)).alias("clicks"),
            F.sum(when(is_loadable, col("spend_hour")).otherwise(0.0)).alias("spend"),
            _file_digest(),
        )
    )
    return file_stats.drop("digest").join(
        _find_duplicates_by_digest(file_stats), "file_name", "left"
    )


def compact_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write one row per fact key to ``path``, merging partial hours and skipping duplicate files."""
    compacted = reaggregate_metrics(
        parse_staged_rows(drop_duplicate_files(lines)),
        F.max("sources").alias("sources"),
        F.max("company_id").alias("company_id"),
        count("*").alias("pieces"),
    )
    store = StoredTable(lines.sparkSession, path, COMPACTED_FACT, by_date="Date")
    store.replace(compacted)
    return store.read()


def repair_companies(lines: DataFrame, jobs: DataFrame, path: str) -> DataFrame:
    """Write all staged rows to ``path`` with their job's ``company_id``, and return the changes."""
    staged = parse_staged_rows(lines).withColumnRenamed("company_id", "old_company_id")
    repaired = materialize(join_lookup(staged, get_job_owners(jobs), "job_id"))
    StoredTable(lines.sparkSession, path, schemas.HOURLY_FACT).replace(repaired)
    return repaired.filter(~col("old_company_id").eqNullSafe(col("company_id"))).select(
        "file_name",
        "line_no",
        "job_id",
        "old_company_id",
        col("company_id").alias("new_company_id"),
        "spend_hour",
    )


def audit_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the load manifest for the staged files."""
    return build_file_manifest(read_table(spark, data_dir, "staged_result_csv"))


def compact_staged_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the staged files into one row per hourly key."""
    lines = read_table(spark, data_dir, "staged_result_csv")
    return compact_lines(lines, make_unique_path(spark, "compacted"))


def repair_company_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct staged company ids that came from the legacy lookup, and return the changes."""
    lines, jobs = read_tables(spark, data_dir, "staged_result_csv", "job")
    return repair_companies(lines, jobs, make_unique_path(spark, "repaired"))


def _file_digest() -> Column:
    """Aggregate a file's data lines into an order-independent digest, or null if it has none."""
    digest = multiset_digest(when(is_data_line(), col("line")))
    return when(bool_or(is_data_line()), digest).alias("digest")


def _find_duplicates_by_digest(files: DataFrame) -> DataFrame:
    originals = files.groupBy("digest").agg(F.min("file_name").alias("rerun_of"))
    duplicates = join_aggregate(files, originals, "digest").filter(
        "file_name != rerun_of"
    )
    return duplicates.select("file_name", "rerun_of")
