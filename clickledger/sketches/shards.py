"""Sharding for two-stage sketch aggregation.

Every map task emits one sketch per group. On large inputs this would leave a single reduce task
with too many sketches to merge, so they are first merged within shards of map tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

NUM_SHARDS = 512


def with_shard(df: DataFrame) -> DataFrame:
    """Add a ``shard`` column derived from the partition ID. No result depends on its value."""
    return df.withColumn("shard", spark_partition_id() % NUM_SHARDS)
