"""Fixed-size digests for comparing large groups without collecting their values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, md5, when, xxhash64

_NUM_HASHES = 3


def multiset_digest(value: Column) -> Column:
    """Aggregate a group's values, including duplicates, into an order-independent digest.

    Sums three independent 64-bit hashes of each non-null value. The sums support map-side partial
    aggregation, so no task has to hold an entire group.
    """
    hashes = [
        when(value.isNotNull(), xxhash64(lit(seed), value))
        for seed in range(_NUM_HASHES)
    ]
    hash_sums = [
        F.sum(hash_col.cast("decimal(20,0)")).cast("string") for hash_col in hashes
    ]
    return md5(concat_ws(",", *hash_sums))
