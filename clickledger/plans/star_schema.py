"""The star schema behind the dashboards: the hourly fact and three dimensions.

Every foreign key in the fact has a dimension member, so inner joins drop no rows. Each fact row
references exactly one validity period of its company, so the joins do not duplicate rows either.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    timestamp_seconds,
    unix_micros,
)

from clickledger import schemas
from clickledger.functions import clock
from clickledger.operators.csv_lines import COMPANY_COLUMNS, parse_lines, valid_lines
from clickledger.operators.dimensions import get_job_owners
from clickledger.operators.hourly import build_fact, fact_hour
from clickledger.operators.joins import broadcast_if_small, join_lookup, join_aggregate
from clickledger.plans.companies import build_terms_history
from clickledger.sources.location import read_tables
from clickledger.sources.stored_table import StoredTable, read_stored_table
from clickledger.workspace import materialize, make_unique_path, scratch_folder

UNKNOWN = "Unknown"

# The join keys between the fact table and each dimension.
DIMENSION_KEYS = {
    "publisher": ["publisher_id"],
    "group": ["group_id"],
    "company": ["company_id", "company_period"],
}

# Periods are keyed by their start time in microseconds, which is stable across loads.
_UNDATED_PERIOD = -(1 << 63)


def load_star(
    fact: DataFrame,
    publishers: DataFrame,
    groups: DataFrame,
    companies: DataFrame,
    periods: DataFrame,
    folder: str,
) -> None:
    """Overwrite the ``publisher``, ``group``, ``company`` and ``fact`` tables under ``folder``.

    No table is written unless each fact row matches exactly one member in each dimension.
    """
    spark = fact.sparkSession
    with scratch_folder(spark, "star") as scratch:
        periods = materialize(periods, scratch)
        fact = materialize(
            _with_company_period(fact.fillna({"company_id": 0}), periods), scratch
        )
        known_members = {
            "publisher": publishers.select(
                col("id").alias("publisher_id"), "publisher_name"
            ),
            "group": groups.select("id", "name").toDF("group_id", "group_name"),
            "company": _build_company_dimension(companies, periods),
        }
        dimensions = {
            name: materialize(_add_unknown_members(members, fact, name), scratch)
            for name, members in known_members.items()
        }
        check_referential_integrity(fact, dimensions)
        for name, members in dimensions.items():
            StoredTable(
                spark, f"{folder}/{name}", schemas.like(members.schema)
            ).replace(members)
        StoredTable(spark, f"{folder}/fact", schemas.like(fact.schema), "Date").replace(
            fact
        )


def check_referential_integrity(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> None:
    """Raise ``ValueError`` unless each fact row matches exactly one member in each dimension."""
    for name, members in dimensions.items():
        join_keys = DIMENSION_KEYS[name]
        match_counts = (
            fact.select(join_keys)
            .distinct()
            .join(members.groupBy(join_keys).count(), join_keys, "left")
        )
        if violation := match_counts.fillna({"count": 0}).filter("count != 1").first():
            raise ValueError(
                f"The {name} dimension must have one member for {violation.asDict()}"
            )


def read_star(spark: SparkSession, folder: str) -> DataFrame:
    """Read the fact table with its dimension member names and company period start."""

    def join_dimension(df: DataFrame, name: str) -> DataFrame:
        members = read_stored_table(spark, f"{folder}/{name}")
        return df.join(broadcast_if_small(members), DIMENSION_KEYS[name])

    name_columns = [f"{name}_name" for name in DIMENSION_KEYS]
    star = reduce(
        join_dimension, DIMENSION_KEYS, read_stored_table(spark, f"{folder}/fact")
    )
    return star.select(*schemas.HOURLY_FACT.names, *name_columns, "company_valid_from")


def build_star_schema(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the star schema into ``folder`` (a new one by default) and return it denormalized."""
    folder = folder or make_unique_path(spark, "star")
    tracking, jobs, lines = read_tables(
        spark, data_dir, "tracking", "job", "company_csv"
    )
    *lookup_tables, companies = read_tables(
        spark, data_dir, "master_publisher", "job_group", "company"
    )
    periods = build_terms_history(
        companies, valid_lines(parse_lines(lines, COMPANY_COLUMNS))
    )
    load_star(
        build_fact(tracking, get_job_owners(jobs)),
        *lookup_tables,
        companies,
        periods,
        folder,
    )
    return read_star(spark, folder)


def _with_company_period(fact: DataFrame, periods: DataFrame) -> DataFrame:
    """Add the company period in effect at the start of each row's hour.

    Rows that predate a company's first period are assigned to that period.
    """
    first_starts = periods.groupBy("company_id").agg(
        F.min("valid_from").alias("first_from")
    )
    validity_ranges = join_aggregate(periods, first_starts, "company_id").select(
        "company_id",
        "valid_from",
        "valid_to",
        nullif("valid_from", "first_from").alias("opens"),
    )
    hour_start = timestamp_seconds(fact_hour() * clock.HOUR)
    is_out_of_range = (hour_start < col("opens")) | (hour_start >= col("valid_to"))
    matched = join_lookup(fact, validity_ranges, "company_id").filter(
        ~is_out_of_range.eqNullSafe(True)
    )
    period_key = coalesce(unix_micros("valid_from"), lit(_UNDATED_PERIOD))
    return matched.select(*fact.columns, period_key.alias("company_period"))


def _build_company_dimension(companies: DataFrame, periods: DataFrame) -> DataFrame:
    company_names = companies.select(col("id").alias("company_id"), "name")
    members = periods.unionByName(
        company_names.join(periods, "company_id", "left_anti"), True
    )
    return members.select(
        "company_id",
        coalesce(unix_micros("valid_from"), lit(_UNDATED_PERIOD)).alias(
            "company_period"
        ),
        *[
            col(name).alias(f"company_{name}")
            for name in ("name", "valid_from", "valid_to")
        ],
    )


def _add_unknown_members(members: DataFrame, fact: DataFrame, name: str) -> DataFrame:
    missing_keys = (
        fact.select(DIMENSION_KEYS[name])
        .distinct()
        .join(members, f"{name}_id", "left_anti")
    )
    unknown_members = missing_keys.withColumn(f"{name}_name", lit(UNKNOWN))
    return members.unionByName(unknown_members, allowMissingColumns=True)
