"""Event generation: synthetic traffic for load tests, and keys for replaying applications."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring

from clickledger import defaults, schemas
from clickledger.functions import clock, draws, timeuuid
from clickledger.functions.funnel import CLICK, CONVERSION, QUALIFIED, UNQUALIFIED
from clickledger.operators.dimensions import get_jobs_with_group, get_publisher_ids
from clickledger.operators.event_times import with_time_uuid, with_write_time
from clickledger.operators.sampling import with_sampled_values
from clickledger.sources.location import Location, read_table, read_tables
from clickledger.workspace import make_unique_path

# The distribution of event types in generated traffic, in percent.
TYPE_WEIGHTS = {CLICK: 70, CONVERSION: 10, QUALIFIED: 10, UNQUALIFIED: 10}

_EVENTS_PER_TASK = 4_000_000


def generate_events(
    jobs: DataFrame,
    publishers: DataFrame,
    num_events: int,
    seed: int,
    write_time: datetime | None = None,
) -> DataFrame:
    """Generate ``num_events`` events whose type, bid and four ids are sampled independently.

    The keys are unique and fall within the second of ``write_time``, which defaults to now.
    The output is deterministic for the given arguments, regardless of partitioning.
    """
    spark = jobs.sparkSession
    write_time = write_time or clock.current_second()
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_events // _EVENTS_PER_TASK
    )
    row_id = col("id")

    def random_bits_for(salt: str) -> Column:
        return draws.random_bits(seed, salt, row_id)

    pools = {
        "job_id": jobs.select("id", "id"),
        "campaign_id": jobs.select("id", "campaign_id"),
        "group_id": get_jobs_with_group(jobs),
        "publisher_id": get_publisher_ids(publishers).select(
            "publisher_id", "publisher_id"
        ),
    }
    events = with_sampled_values(
        spark.range(num_events, numPartitions=num_partitions), pools, random_bits_for
    )

    first_tick = timeuuid.timestamp_to_ticks(
        clock.timestamp_literal(write_time.replace(microsecond=0))
    )
    ticks = first_tick + draws.uniform_int(
        random_bits_for("tick"), 0, timeuuid.TICKS_PER_SECOND - 1
    )
    unique_suffix = row_id.bitwiseXOR(draws.random_bits(seed, "node", lit(0)))
    event_columns = {
        "create_time": timeuuid.build_time_uuid(ticks, unique_suffix),
        "bid": draws.uniform_int(random_bits_for("bid"), 0, 1).cast("double"),
        "custom_track": draws.weighted_choice(random_bits_for("type"), TYPE_WEIGHTS),
    }
    return with_write_time(events.withColumns(event_columns), write_time).select(
        *schemas.TRACKING.names
    )


def generate_application_keys(
    applications: DataFrame, write_time: datetime | None = None
) -> DataFrame:
    """Generate event keys from application creation times, setting ``ts`` to ``write_time`` or now."""
    keyed = with_write_time(
        with_time_uuid(applications, "created_date", "id"), write_time
    )
    return keyed.select(
        col("id").alias("application_id"),
        "create_time",
        substring("create_time", 1, 18).alias("time_fields"),
        "ts",
    )


def generate_tracking(
    spark: SparkSession,
    data_dir: str,
    events_per_job: int = 50,
    seed: int = 42,
    write_time: datetime = defaults.WRITE_TIME,
) -> DataFrame:
    """Append generated traffic for the jobs and publishers to a new event table, and return it."""
    jobs, publishers = read_tables(spark, data_dir, "job", "master_publisher")
    table = Location(make_unique_path(spark, "generated"), as_declared=True)
    table.append(
        generate_events(
            jobs, publishers, events_per_job * jobs.count(), seed, write_time
        )
    )
    return table.read(spark, schemas.TRACKING)


def assign_time_uuid(
    spark: SparkSession, data_dir: str, write_time: datetime = defaults.WRITE_TIME
) -> DataFrame:
    """Assign keys and write timestamps for replaying the applications into the event log."""
    return generate_application_keys(
        read_table(spark, data_dir, "job_application"), write_time
    )
