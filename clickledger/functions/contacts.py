"""Normalize applicant-entered contact details for matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    split,
    transform,
    trim,
    when,
)

MIN_PHONE_DIGITS = 7


def normalize_email(email: Column | str) -> Column:
    """Trim and lowercase an email address. Return null if the result is empty."""
    return nullif(lower(trim(email)), lit(""))


def normalize_phone(phone: Column | str) -> Column:
    """Strip all but ASCII digits from a phone number. Return null if too short to identify anyone."""
    digits = regexp_replace(phone, "[^0-9]+", "")
    return when(length(digits) >= MIN_PHONE_DIGITS, digits)


def parse_member_ids(delimited_ids: Column | str) -> Column:
    """Parse a ``&&``-delimited string into distinct user IDs, skipping invalid items."""
    items = transform(split(delimited_ids, "&&"), lambda item: trim(item))
    valid_ids = F.filter(items, lambda item: item.rlike(r"\A[0-9]{1,18}\z"))
    return array_distinct(valid_ids.cast("array<bigint>"))
