"""Extracts of the relational dimensions used by the fact jobs and the event generator."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, lit

from clickledger import schemas
from clickledger.operators.dimensions import (
    build_job_lookup,
    get_job_owners,
    get_publisher_ids,
    get_legacy_job_owners,
)
from clickledger.sources.csv_files import read_as_text
from clickledger.sources.database import partition_by_id
from clickledger.sources.location import Location, read_table, table_location
from clickledger.sources.stored_table import StoredTable
from clickledger.workspace import make_unique_path

# Read only the id from the publisher table, which also holds access tokens.
PUBLISHER_IDS = schemas.build_schema(id=schemas.BIGINT)


@dataclass(frozen=True)
class CompanyFiles:
    """Company CSV exports, used by the legacy lookup in place of the job table."""

    path: str


def read_owners(spark: SparkSession, source: Location | CompanyFiles) -> DataFrame:
    """Read the ``job_id`` to ``company_id`` mapping from a job table or the legacy lookup.

    Quoting is disabled for exports, so that a malformed field later in a line cannot hide its id.
    """
    if isinstance(source, CompanyFiles):
        return get_legacy_job_owners(
            read_as_text(spark, source.path, schemas.COMPANY, quote="")
        )
    return get_job_owners(source.read(spark, schemas.JOB))


def copy_job_dimension(
    spark: SparkSession, jobs: Location, path: str, num_connections: int = 8
) -> DataFrame:
    """Overwrite the lookup table at ``path`` with the current jobs, and return it.

    A database source is read in parallel over ``num_connections`` id ranges.
    """
    source = partition_by_id(spark, jobs, "id", num_connections)
    lookup = StoredTable(spark, path, schemas.JOB_LOOKUP)
    lookup.replace(build_job_lookup(source.read(spark, schemas.JOB)))
    return lookup.read()


def as_job_source(path: str) -> Location:
    """Expose a lookup table as the job table, so scheduled runs do not query the database."""
    return Location(path, columns={"id": "job_id"})


def build_key_pools(
    spark: SparkSession, jobs: Location, publishers: Location
) -> DataFrame:
    """Build the sampling pools for generated events, with each id's weight and share of its pool."""
    job_keys = jobs.read(spark, schemas.JOB).withColumnsRenamed(
        {"id": "job", "campaign_id": "campaign", "group_id": "group"}
    )
    publisher_keys = get_publisher_ids(publishers.read(spark, PUBLISHER_IDS))
    entries = (
        job_keys.unpivot([], ["job", "campaign", "group"], "pool", "key_id")
        .union(publisher_keys.select(lit("publisher"), "publisher_id"))
        .dropna()
    )
    weights = entries.groupBy("pool", "key_id").agg(count("*").alias("weight"))
    pool_totals = entries.groupBy("pool").count()
    return weights.join(broadcast(pool_totals), "pool").select(
        "pool", "key_id", "weight", (col("weight") / col("count")).alias("share")
    )


def extract_job_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the job dimension into a new lookup table."""
    return copy_job_dimension(
        spark, table_location(data_dir, "job"), make_unique_path(spark, "jobs")
    )


def build_dimension_key_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sampling pools of job, campaign, group and publisher ids."""
    publishers = table_location(data_dir, "master_publisher")
    return build_key_pools(spark, table_location(data_dir, "job"), publishers)


def distinct_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct publisher ids, including inactive publishers."""
    return get_publisher_ids(read_table(spark, data_dir, "master_publisher"))


def company_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy job-to-company lookup, for reproducing metrics staged with it."""
    return get_legacy_job_owners(read_table(spark, data_dir, "company"))
