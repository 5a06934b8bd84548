"""Upserts into a large stored table, at a cost proportional to the size of the change."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from clickledger.operators import joins
from clickledger.sources.stored_table import CommitMetadata, StoredTable

# Maximum Bloom filter regions and 64-bit words per region, which bound its broadcast size.
_FILTER_REGIONS = 256
_WORDS_PER_REGION = 8192


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, period: Column, num_keys: int | None = None
) -> DataFrame:
    """Return the rows of ``df`` that match ``keys_df`` on its columns, avoiding a full shuffle.

    The keys are counted unless ``num_keys`` is given. A small key set is broadcast. A large one is
    first reduced to a fixed-size, single-hash Bloom filter that prefilters rows on the map side.
    ``period`` is derived from the key columns and selects the filter region, so a high-volume
    current hour cannot saturate the regions of earlier, low-volume hours.
    """
    num_keys = joins.counted(keys_df) if num_keys is None else num_keys
    if num_keys <= joins.BROADCAST_ROWS:
        return df.join(broadcast(keys_df), keys_df.columns, "left_semi").select(
            df.columns
        )

    key_hash = xxhash64(*keys_df.columns)
    region_offset = pmod(period, lit(_FILTER_REGIONS)) * _WORDS_PER_REGION
    word_index = (
        region_offset + pmod(shiftright(key_hash, 6), lit(_WORDS_PER_REGION))
    ).alias("_word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = keys_df.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    with_filter_bits = df.select("*", word_index).join(broadcast(bloom_filter), "_word")
    candidates = with_filter_bits.filter(col("_bits").bitwiseAND(bit_mask) != 0)
    # Use an inner join, because the optimizer would push a semi join below the Bloom filter.
    return joins.join_aggregate(candidates, keys_df.distinct(), keys_df.columns).select(
        df.columns
    )


def upsert(
    table: StoredTable,
    changes: DataFrame,
    key_columns: Sequence[str],
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    period: Column,
    metadata: CommitMetadata | None = None,
) -> set[date | None]:
    """Upsert ``changes``, replacing rows with matching keys by ``merge_fn(matched, changes)``.

    No other row is shuffled or written. Returns the affected dates. Keys must be non-null and
    determine the row's date, since only keys for stored dates are looked up. For ``period``, see
    :func:`filter_by_keys`. Unless the table is empty, ``changes`` is read up to four times, so
    cache it if it is expensive.
    """
    table = table.pinned()
    stored_dates = table.dates()
    if not stored_dates:
        table.append(merge_fn(table.read(), changes), metadata)
        return table.dates()

    counts_by_date = table.rows_per_date(changes)

    def find_matched_rows(stored: DataFrame) -> DataFrame:
        keys_df = table.outside_dates(
            changes, counts_by_date.keys() - stored_dates
        ).select(*key_columns)
        return filter_by_keys(
            stored,
            keys_df,
            period,
            sum(counts_by_date.get(day, 0) for day in stored_dates),
        )

    table.revise(
        counts_by_date,
        find_matched_rows,
        lambda matched: merge_fn(matched, changes),
        metadata,
    )
    return set(counts_by_date)
