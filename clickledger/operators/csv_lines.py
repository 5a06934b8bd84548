"""Parse CSV lines into typed rows, validating each line independently."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, inline_outer, size, struct, transform

from clickledger import schemas
from clickledger.functions import csv_fields


class CsvColumn(NamedTuple):
    """A positional CSV column definition. ``parse`` returns null for invalid input."""

    name: str
    parse: Callable[[Column], Column]
    may_be_empty: bool = False


STAGED_FACT_COLUMNS = (
    CsvColumn("job_id", csv_fields.as_whole_number),
    CsvColumn("publisher_id", csv_fields.as_whole_number),
    CsvColumn("campaign_id", csv_fields.as_whole_number),
    CsvColumn("group_id", csv_fields.as_whole_number),
    CsvColumn("Date", csv_fields.as_date),
    CsvColumn("Hour", csv_fields.as_hour),
    CsvColumn("spend_hour", csv_fields.as_double),
    CsvColumn("clicks", csv_fields.as_whole_number),
    CsvColumn("bid_set", csv_fields.as_double),
    CsvColumn("conversion", csv_fields.as_whole_number),
    CsvColumn("qualified", csv_fields.as_whole_number),
    CsvColumn("unqualified", csv_fields.as_whole_number),
    CsvColumn("sources", csv_fields.as_text, may_be_empty=True),
    CsvColumn("company_id", csv_fields.as_whole_number, may_be_empty=True),
)

_EXPORT_PARSERS = {
    schemas.BIGINT: csv_fields.as_bigint,
    schemas.INT: csv_fields.as_int,
    schemas.DOUBLE: csv_fields.as_double,
    schemas.STRING: csv_fields.as_text,
    schemas.TIMESTAMP: csv_fields.as_timestamp,
}

COMPANY_COLUMNS = tuple(
    CsvColumn(
        column.name, _EXPORT_PARSERS[column.dataType], may_be_empty=column.name != "id"
    )
    for column in schemas.COMPANY
)


def is_data_line() -> Column:
    """Return true for all but each file's first line, which is always treated as the header."""
    return col("line_no") > 1


def parse_lines(lines: DataFrame, columns: tuple[CsvColumn, ...]) -> DataFrame:
    """Skip header lines and parse the rest into typed ``columns`` with an ``is_valid`` flag."""
    return with_parsed_fields(lines.filter(is_data_line()), columns)


def with_parsed_fields(lines: DataFrame, columns: tuple[CsvColumn, ...]) -> DataFrame:
    """Add the typed ``columns`` parsed from each ``line``, and an ``is_valid`` flag.

    A line is valid if it has exactly one field per column and every field either parses or is
    empty where that is allowed.
    """
    parsed, is_valid = _build_line_parser(columns)
    return (
        lines.select("*", inline_outer(parsed))
        .withColumn("is_valid", is_valid)
        .drop("fields")
    )


def valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid typed rows with their source file name and line number."""
    return parsed.filter("is_valid").drop("line", "is_valid")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw malformed lines, for a quarantine table."""
    return parsed.filter("NOT is_valid").select(*schemas.FILE_LINES.names)


@cache
def _build_line_parser(columns: tuple[CsvColumn, ...]) -> tuple[Column, Column]:
    """Build a single-struct array of a line's parsed values, and a predicate that validates them.

    Transforming a one-element array splits each line only once. As plain columns, the parsers would
    be inlined into every downstream filter and compile to a method too large for the JVM to
    optimize.
    """

    def parse_fields(fields: Column) -> Column:
        parsed = [
            c.parse(get(fields, index)).alias(c.name) for index, c in enumerate(columns)
        ]
        return struct(fields.alias("fields"), *parsed)

    is_valid = size("fields") == len(columns)
    for index, column in enumerate(columns):
        is_parsed = col(column.name).isNotNull()
        is_valid &= (
            (is_parsed | (get("fields", index) == ""))
            if column.may_be_empty
            else is_parsed
        )
    wrapped_fields = array(csv_fields.split_fields(col("line")))
    return transform(wrapped_fields, parse_fields), is_valid.eqNullSafe(True)
