"""Surrogate row keys for documents whose ids may be null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lpad,
    make_valid_utf8,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)


def row_key(*extra_cols: Column) -> Column:
    """Build a 16-byte join key from ``doc_id`` and a hash of ``text`` and ``extra_cols``.

    Results are joined back to the input on this key. Unlike ``doc_id``, it is never null and
    distinguishes different texts that share an id. Unlike a text digest, it avoids skew when a
    text has many duplicates.
    """
    doc_id = col("doc_id").cast("long")
    key_parts = [zeroifnull(doc_id), xxhash64(doc_id.isNull(), "text", *extra_cols)]
    return unhex(concat(*[lpad(F.hex(part), 16, "0") for part in key_parts])).alias(
        "key"
    )


def to_keyed_bytes(docs: DataFrame) -> DataFrame:
    """Select the row ``key``, ``doc_id``, and ``text`` cast to UTF-8 bytes."""
    return docs.select(
        row_key(), col("doc_id").cast("long"), col("text").cast("binary")
    )


def to_keyed_rows(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the row ``key`` and nest all columns in a ``row`` struct to avoid name collisions."""
    return docs.select(row_key(*extra_cols), struct("*").alias("row"))


def sanitize_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")
