"""Version 1 UUIDs (RFC 9562, section 5.1), which serve as event keys and encode the event time.

The format is ``llllllll-mmmm-1hhh-vsss-nnnnnnnnnnnn``. The high, middle and low fields form a 60-bit
count of 100-nanosecond ticks since 1582-10-15 UTC. That exceeds double precision, so all arithmetic
uses integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    conv,
    lit,
    lower,
    lpad,
    try_add,
    unix_micros,
    when,
)

TICKS_PER_MICROSECOND = 10
TICKS_PER_SECOND = 10_000_000
SECONDS_BEFORE_1970 = 12_219_292_800
TICK_LIMIT = 1 << 60

# Bits available in the last two groups (clock sequence and node) after the variant bits "10".
SUFFIX_BITS = 62

_UUID_V1_PATTERN = (
    r"\A\p{XDigit}{8}-\p{XDigit}{4}-1\p{XDigit}{3}-\p{XDigit}{4}-\p{XDigit}{12}\z"
)


def is_time_uuid(key: Column) -> Column:
    """Check that the entire key is a case-insensitive 8-4-4-4-12 hex UUIDv1. Never returns null."""
    return key.isNotNull() & key.rlike(_UUID_V1_PATTERN)


def uuid_to_ticks(key: Column) -> Column:
    """Extract the tick count. The result is undefined unless the key passes :func:`is_time_uuid`."""
    # Slicing binary is cheaper than slicing a string, which requires a character-by-character scan.
    key_bytes = key.cast("binary")
    time_hex = concat(
        key_bytes.substr(16, 3), key_bytes.substr(10, 4), key_bytes.substr(1, 8)
    ).cast("string")
    return conv(time_hex, 16, 10).try_cast("bigint")


def ticks_to_epoch_seconds(ticks: Column) -> Column:
    """Convert ticks to Unix epoch seconds, rounding down."""
    return call_function("div", ticks, lit(TICKS_PER_SECOND)) - SECONDS_BEFORE_1970


def uuid_to_epoch_seconds(key: Column) -> Column:
    """Extract Unix epoch seconds from a key that passes :func:`is_time_uuid`."""
    return ticks_to_epoch_seconds(uuid_to_ticks(key))


def timestamp_to_ticks(timestamp: Column) -> Column:
    """Convert a timestamp to ticks. Return null if it is outside the 60-bit range."""
    micros = try_add(unix_micros(timestamp), lit(SECONDS_BEFORE_1970 * 1_000_000))
    in_range = micros.between(0, (TICK_LIMIT - 1) // TICKS_PER_MICROSECOND)
    return when(in_range, micros * TICKS_PER_MICROSECOND)


def build_time_uuid(ticks: Column, suffix: Column) -> Column:
    """Build a lowercase UUIDv1 from ``ticks`` and the low 62 bits of ``suffix``."""
    time_hex = lpad(F.hex(ticks), 15, "0")
    suffix_hex = F.hex(suffix.bitwiseAND((1 << SUFFIX_BITS) - 1).bitwiseOR(-(1 << 63)))
    dash = lit("-")
    return lower(
        concat(
            time_hex.substr(8, 8),
            dash,
            time_hex.substr(4, 4),
            lit("-1"),
            time_hex.substr(1, 3),
            dash,
            suffix_hex.substr(1, 4),
            dash,
            suffix_hex.substr(5, 12),
        )
    )
