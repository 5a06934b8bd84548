"""Company dimension: CSV import, upserts and SCD Type 2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, desc, lit, max_by, struct, when

from clickledger import schemas
from clickledger.operators.csv_lines import (
    COMPANY_COLUMNS,
    parse_lines,
    rejected_lines,
    valid_lines,
)
from clickledger.operators.running import (
    running_max,
    running_min,
    with_range_slices,
    with_running_aggregates,
)
from clickledger.sources.location import read_table, read_tables
from clickledger.sources.stored_table import StoredTable
from clickledger.workspace import cached, materialize, make_unique_path

EXPORTED_COMPANIES = schemas.build_schema(
    schemas.build_schema(file_name=schemas.STRING, line_no=schemas.BIGINT),
    schemas.COMPANY,
)

# A change to any of these starts a new period in a company's history.
TERM_COLUMNS = ("name", "status", "manage_type", "flat_rate", "percentage_of_click")


def import_exports(lines: DataFrame, folder: str) -> DataFrame:
    """Write the typed rows to ``folder/rows`` and malformed lines to ``folder/quarantine``.

    Returns the stored rows, each with its file name and line number.
    """
    spark = lines.sparkSession
    valid_table = StoredTable(spark, f"{folder}/rows", EXPORTED_COMPANIES)
    quarantine_table = StoredTable(spark, f"{folder}/quarantine", schemas.FILE_LINES)
    with cached(parse_lines(lines, COMPANY_COLUMNS)) as parsed:
        quarantine_table.replace(rejected_lines(parsed))
        valid_table.replace(valid_lines(parsed))
    return valid_table.read()


def merge_exports(store: StoredTable, exported: DataFrame) -> DataFrame:
    """Upsert each company's latest version and return the table with an ``action`` column.

    Companies missing from an export are retained, and stale exports never overwrite newer rows.
    """
    store = store.pinned()
    latest = _get_latest_versions(_union_versions(store.read(), exported), "id")
    action = when(col("is_stored"), "kept").when(col("was_stored"), "updated")
    with_action = latest.select(
        *schemas.COMPANY.names, action.otherwise("inserted").alias("action")
    )
    merged = materialize(with_action)
    store.replace(merged)
    return merged


def build_terms_history(companies: DataFrame, exported: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period of unchanged name, status and fees.

    ``valid_to`` is the start of the company's next period, and null for the current one.
    """
    columns = ["id", "last_modified_date", *TERM_COLUMNS]
    exported_versions = exported.select(*columns, "file_name", "line_no")
    versions = _union_versions(companies.select(columns), exported_versions)
    deduplicated = _get_latest_versions(
        versions.dropna(subset="last_modified_date"), "id", "last_modified_date"
    )
    timeline = with_range_slices(
        deduplicated.select(
            col("id").alias("company_id"),
            col("last_modified_date").alias("valid_from"),
            struct(*TERM_COLUMNS).alias("terms"),
        ),
        "company_id",
        "valid_from",
    )
    with_previous = with_running_aggregates(
        timeline,
        {"previous": running_max(struct("valid_from", "terms"))},
        keys=["company_id"],
        order=["valid_from"],
        slice_by=col("slice"),
        include_current=False,
    )
    periods = with_running_aggregates(
        with_previous.filter(~col("terms").eqNullSafe(col("previous.terms"))),
        {"valid_to": running_min(col("valid_from"))},
        keys=["company_id"],
        order=[desc("valid_from")],
        slice_by=-col("slice"),
        include_current=False,
    )
    return periods.select("company_id", "valid_from", "valid_to", "terms.*")


def import_company_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the company exports as typed rows and quarantine malformed lines."""
    lines = read_table(spark, data_dir, "company_csv")
    return import_exports(lines, make_unique_path(spark, "company-exports"))


def upsert_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CSV exports into a stored copy of the company table."""
    store = StoredTable(spark, make_unique_path(spark, "company"), schemas.COMPANY)
    store.replace(read_table(spark, data_dir, "company"))
    return merge_exports(store, import_company_csv(spark, data_dir))


def company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each company's terms history, so past spend can be matched to the fees in effect."""
    companies, lines = read_tables(spark, data_dir, "company", "company_csv")
    periods = build_terms_history(
        companies, valid_lines(parse_lines(lines, COMPANY_COLUMNS))
    )
    history = StoredTable(
        spark, make_unique_path(spark, "company-history"), periods.schema
    )
    history.replace(periods)
    return history.read()


def _union_versions(stored: DataFrame, exported: DataFrame) -> DataFrame:
    return stored.withColumn("is_stored", lit(True)).unionByName(
        exported.withColumn("is_stored", lit(False)), allowMissingColumns=True
    )


def _get_latest_versions(versions: DataFrame, *keys: str) -> DataFrame:
    """Return the latest version per key. Ties prefer the stored row, then the last file and line."""
    precedence = struct("last_modified_date", "is_stored", "file_name", "line_no")
    return (
        versions.groupBy(*keys)
        .agg(
            max_by(struct("*"), precedence).alias("winner"),
            bool_or("is_stored").alias("was_stored"),
        )
        .select("winner.*", "was_stored")
    )
