"""Deterministic pseudorandom sampling.

Each value is a hash of a seed, a salt and a row number. It is independent of partitioning, so a
retried task produces exactly the same values as the failed attempt.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, pmod, when, xxhash64


def random_bits(seed: int, salt: str, row_number: Column) -> Column:
    """Generate 64 pseudorandom bits. Different salts produce independent values."""
    return xxhash64(lit(f"{seed}/{salt}"), row_number)


def uniform_int(bits: Column, low: int, high: int) -> Column:
    """Sample an integer uniformly from ``low`` to ``high``, inclusive."""
    return pmod(bits, lit(high - low + 1)) + low


def weighted_choice(bits: Column, weights: Mapping[str, int]) -> Column:
    """Sample a label with probability proportional to its weight."""
    sample = uniform_int(bits, 1, sum(weights.values()))
    upper_bounds = zip(weights, accumulate(weights.values()), strict=True)
    return coalesce(*[when(sample <= bound, label) for label, bound in upper_bounds])
