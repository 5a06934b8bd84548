"""Approximate applicant overlap between publishers using theta sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
)

from clickledger.functions.contacts import normalize_email
from clickledger.operators.running import with_positions
from clickledger.sketches.shards import with_shard
from clickledger.sources.location import read_table
from clickledger.workspace import materialize

# 2^17 hashes (about 1 MiB): exact up to that many applicants, then within 0.3% of the union size.
PRECISION = 17


def estimate_publisher_overlaps(
    applications: DataFrame, precision: int = PRECISION
) -> DataFrame:
    """Estimate the applicant union and intersection sizes for each pair of publishers.

    Publisher sketches are paired once per output row, avoiding an applicant-level self-join.
    """
    applicants = applications.select(
        "publisher_id", normalize_email("email").alias("address")
    )
    sketches = materialize(
        with_shard(applicants.dropna())
        .groupBy("publisher_id", "shard")
        .agg(theta_sketch_agg("address", precision).alias("sketch"))
        .groupBy("publisher_id")
        .agg(theta_union_agg("sketch", precision).alias("sketch"))
    )
    indexed_publishers = with_positions(sketches.select("publisher_id"), "publisher_id")
    pairs = (
        indexed_publishers.filter("position > 0")
        .withColumn("position", explode(sequence(lit(0), col("position") - 1)))
        .join(
            indexed_publishers.withColumnRenamed("publisher_id", "other_id"), "position"
        )
        .select(
            least("publisher_id", "other_id").alias("publisher_a"),
            greatest("publisher_id", "other_id").alias("publisher_b"),
        )
    )
    union_size = theta_sketch_estimate(theta_union("a", "b", precision))
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return (
        pairs.repartition(
            applications.sparkSession.sparkContext.defaultParallelism, *pairs.columns
        )
        .join(sketches.toDF("publisher_a", "a"), "publisher_a")
        .join(sketches.toDF("publisher_b", "b"), "publisher_b")
        .select(
            *pairs.columns,
            union_size.alias("combined_applicants"),
            least(intersection_size, union_size).alias("shared_applicants"),
        )
    )


def approx_applicant_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate shared applicants per publisher pair, identifying applicants by email address."""
    return estimate_publisher_overlaps(read_table(spark, data_dir, "job_application"))
