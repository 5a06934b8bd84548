"""Join strategies for skewed data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from clickledger.workspace import materialize

# Broadcast threshold. This many narrow rows take a few megabytes.
BROADCAST_ROWS = 100_000

# Minimum row count for a key to be treated as hot.
HOT_KEY_ROWS = 10_000

_SALTS_PER_PARTITION = 4
_SAMPLE_FRACTION = 0.01


def counted(lookup: DataFrame) -> int:
    """Return the row count, capped at one more than the broadcast threshold."""
    return lookup.limit(BROADCAST_ROWS + 1).count()


def broadcast_if_small(lookup: DataFrame, size: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow ``lookup`` if it is small. Counts rows unless given ``size``.

    Spark cannot estimate the size of a database table or an aggregate in advance, and would shuffle
    the other side before measuring it. A larger lookup is rebalanced as in :func:`join_aggregate`.
    """
    size = counted(lookup) if size is None else size
    return lookup.hint("broadcast" if size <= BROADCAST_ROWS else "rebalance")


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side is broadcast through the driver.

    Spark estimates size from compressed files and ignores the rows that an explode adds, so it can
    mistake a gigabyte for a few megabytes. Adaptive execution still splits skewed partitions.
    """
    return df.hint("merge")


def broadcast_or_shuffle(lookup: DataFrame) -> DataFrame:
    """Like :func:`broadcast_if_small`, but force a shuffle join for a larger lookup."""
    return (
        broadcast(lookup)
        if counted(lookup) <= BROADCAST_ROWS
        else force_shuffle_join(lookup)
    )


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate that has one row per join key.

    Adaptive execution splits a skewed join partition only if both sides come directly from a
    shuffle. An aggregate is already partitioned by its key and is not shuffled again, so all rows
    of a hot key would go to one task, as with a window. Rebalancing the small side re-enables skew
    handling. Spark still broadcasts it whenever its runtime size allows.
    """
    return df.join(
        agg_df.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join to a narrow dimension, using a broadcast join if it has few rows, else a salted join."""
    if counted(lookup) <= BROADCAST_ROWS:
        return df.join(broadcast(lookup), key, how)
    return join_salted(df, lookup, key, how)


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    counts: DataFrame | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Inner or left join two large tables, salting the hot keys of ``df`` to reduce skew.

    The salt comes from the input partition ID, so it is stable across retries. Lookup rows for hot
    keys are replicated once per salt. ``counts`` has one row per ``key`` with its ``count``, and
    defaults to an estimate from a sample of ``df``. It affects performance only, never the result.
    The hottest keys are salted up to the broadcast threshold, so any other key holds a negligible
    share of the rows. If ``may_broadcast`` is false, the join uses :func:`force_shuffle_join`.
    """

    def apply_join_hint(side: DataFrame) -> DataFrame:
        return side if may_broadcast else force_shuffle_join(side)

    if counts is None:
        estimated_count = (count("*") / _SAMPLE_FRACTION).alias("count")
        counts = (
            df.select(key)
            .sample(_SAMPLE_FRACTION, seed=0)
            .groupBy(key)
            .agg(estimated_count)
        )
    hot_keys = counts.filter(col("count") >= HOT_KEY_ROWS)
    if hot_keys.isEmpty():
        return df.join(apply_join_hint(lookup), key, how)

    top_keys = hot_keys.orderBy(desc("count")).limit(BROADCAST_ROWS)
    hot_key_flags = broadcast(
        materialize(top_keys.select(key, lit(True).alias("_is_hot")))
    )
    df, lookup = (
        side.join(hot_key_flags, key, "left")
        for side in (df, lookup.dropna(subset=key))
    )
    num_salts = _SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salts_per_key = when(col(key).isNull() | col("_is_hot"), num_salts).otherwise(1)
    salted = df.withColumn("_salt", spark_partition_id() % salts_per_key).drop(
        "_is_hot"
    )
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), salts_per_key - 1))
    ).drop("_is_hot")
    return salted.join(apply_join_hint(replicated), [key, "_salt"], how).drop("_salt")
