"""Strict parsing of individual CSV lines.

Spark's CSV reader and casts accept whitespace padding, unclosed quotes and literals such as
``Infinity``. Quarantining malformed lines requires stricter parsing, so each function here
validates the input format first and returns null for invalid values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    split,
    substring_index,
    transform,
    when,
)

from clickledger.functions.numbers import is_finite

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_WELL_QUOTED_LINE = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
# Fast path: most lines have no quotes, or only a quoted empty last field, so a split is enough.
_PLAIN_LINE = r'\A[^"]*+(?:(?<=,)"")?\z'
_INTEGER = r"\A[+-]?[0-9]++\z"
_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?0*[0-9]{1,4})?\z"
_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r" [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?\z"


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Return null if a quote is misplaced or unclosed."""
    plain_fields = split(substring_index(line, '"', 1), ",")
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"))
    unquoted_fields = transform(raw_fields, _unquote)
    return when(line.rlike(_PLAIN_LINE), plain_fields).when(
        line.rlike(_WELL_QUOTED_LINE), unquoted_fields
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def as_text(text: Column) -> Column:
    return when(text != "", text)


def as_int(text: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer."""
    return when(text.rlike(_INTEGER), text.try_cast("int"))


def as_bigint(text: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer."""
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def as_whole_number(text: Column) -> Column:
    """Parse a 64-bit integer in plain, decimal or scientific notation: ``98``, ``98.0``, ``3.1E9``.

    Avoids casting through double, which would lose precision for IDs wider than 53 bits.
    """
    significant_digits = btrim(regexp_replace(text, r"[eE].*|[^0-9]", ""), lit("0"))
    decimal_value = text.try_cast("decimal(38,19)")
    bigint_value = decimal_value.try_cast("bigint")
    is_lossless = (length(significant_digits) <= 19) & (
        (bigint_value != 0) | (significant_digits == "")
    )
    return when(
        text.rlike(r"\A[+-]?[0-9]++(?:\.0*+)?\z"),
        substring_index(text, ".", 1).try_cast("bigint"),
    ).when(text.rlike(_NUMBER) & is_lossless & (decimal_value % 1 == 0), bigint_value)


def as_hour(text: Column) -> Column:
    """Parse an integer hour from 0 to 23."""
    return get(sequence(lit(0), lit(23)), as_whole_number(text).try_cast("int"))


def as_double(text: Column) -> Column:
    """Parse a finite double."""
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER) & is_finite(number), number)


def as_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return when(text.rlike(_DATE + r"\z"), text.try_cast("date"))


def as_timestamp(text: Column) -> Column:
    """Parse a valid UTC timestamp in ``yyyy-MM-dd HH:mm:ss`` format with up to six fractional digits."""
    return when(text.rlike(_DATE + _TIME), concat(text, lit("Z")).try_cast("timestamp"))
