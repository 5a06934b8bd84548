"""Helpers for conforming DataFrames to a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    isnan,
    lit,
    raise_error,
    regexp_replace,
    rint,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

# At or above these magnitudes, a floating-point type cannot distinguish consecutive integers.
_EXACT_INTEGER_LIMITS = {FloatType(): 2.0**24, DoubleType(): 2.0**53}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` by case-insensitive name and cast them to its types.

    Integers stored as strings may have a trailing ``.0``. For integers stored as floating point,
    NaN becomes null, and a value that is not an exact integer fails the job instead of rounding.
    """
    if df.schema.simpleString() == schema.simpleString():
        return df
    source_types = _get_column_types(df.schema)

    def cast_column(field: StructField) -> Column | str:
        value = col(field.name)
        source_type = source_types.get(field.name.lower())
        if source_type == field.dataType:
            return field.name
        if isinstance(field.dataType, IntegralType):
            if isinstance(source_type, StringType):
                value = regexp_replace(value, r"\.0*\z", "")
            elif source_type in _EXACT_INTEGER_LIMITS:
                error_message = concat(
                    lit(f"{field.name} is no exact integer: "), value
                )
                checked = when(
                    _is_inexact(value, source_type), raise_error(error_message)
                )
                value = checked.when(~isnan(value), value)
        return value.cast(field.dataType).alias(field.name)

    return df.select(*[cast_column(field) for field in schema])


def preserve_float_types(schema: StructType, source_schema: StructType) -> StructType:
    """Return ``schema``, keeping the source type of integer columns stored as floating point."""
    source_types = _get_column_types(source_schema)

    def resolve_field(field: StructField) -> StructField:
        source_type = source_types.get(field.name.lower())
        is_float = (
            isinstance(field.dataType, IntegralType)
            and source_type in _EXACT_INTEGER_LIMITS
        )
        return StructField(field.name, source_type) if is_float else field

    return StructType([resolve_field(field) for field in schema])


def inexact_integer_checks(df: DataFrame, schema: StructType) -> list[Column]:
    """Return one predicate per integer column stored as floating point.

    Each is true for values that :func:`conform_to_schema` rejects as inexact, and is never null.
    """
    float_schema = preserve_float_types(schema, df.schema)
    return [
        _is_inexact(col(c.name), c.dataType)
        for c in float_schema
        if c != schema[c.name]
    ]


def _is_inexact(value: Column, source_type: DataType) -> Column:
    is_exact = (F.abs(value) < _EXACT_INTEGER_LIMITS[source_type]) & (
        rint(value) == value
    )
    return value.isNotNull() & ~isnan(value) & ~is_exact


def _get_column_types(schema: StructType) -> dict[str, DataType]:
    return {column.name.lower(): column.dataType for column in schema}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    null_exprs = [
        f"CAST(NULL AS {c.dataType.simpleString()}) AS `{c.name}`" for c in schema
    ]
    return spark.range(0).limit(0).selectExpr(*null_exprs)
