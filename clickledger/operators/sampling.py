"""Sample dimension values for each row of an arbitrarily large table."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod

from clickledger.operators.joins import broadcast_if_small
from clickledger.operators.running import with_positions
from clickledger.workspace import materialize


def with_sampled_values(
    df: DataFrame, pools: Mapping[str, DataFrame], random_bits: Callable[[str], Column]
) -> DataFrame:
    """Add one column per pool, with values sampled using ``random_bits(name)``.

    A pool has two columns, a unique id and a value. Sampling is with replacement, duplicate values
    have more weight, and an empty pool yields null. Entries are indexed from 0, so sampling is a
    join on a uniformly distributed key.
    """
    tagged_pools = [
        pool.toDF("id", "value").withColumn("pool", lit(name))
        for name, pool in pools.items()
    ]
    indexed = materialize(
        with_positions(reduce(DataFrame.union, tagged_pools), "id", within=["pool"])
    )
    pool_sizes = dict(indexed.groupBy("pool").count().collect())
    for name in pools:
        size = pool_sizes.get(name, 0)
        pool = (
            indexed.filter(col("pool") == name)
            .select("position", "value")
            .toDF("_slot", name)
        )
        with_sample_index = df.withColumn(
            "_slot", pmod(random_bits(name), lit(max(size, 1)))
        )
        df = with_sample_index.join(
            broadcast_if_small(pool, size), "_slot", "left"
        ).drop("_slot")
    return df
