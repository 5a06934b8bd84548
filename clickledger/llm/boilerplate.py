"""Remove boilerplate lines that a site repeats across pages, such as menus, footers and notices.

Line frequency is computed per host, so a sentence that is common on the web but rare on a given
site is kept on that site. Uses only built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count,
    explode,
    lit,
    lower,
    posexplode,
    sequence,
    split,
    transform,
    try_parse_url,
    when,
    xxhash64,
    zeroifnull,
)

from clickledger.llm.rows import to_keyed_rows, row_key
from clickledger.operators.joins import broadcast_if_small, join_aggregate
from clickledger.workspace import materialize

BOILERPLATE_RATIO = 0.02
MIN_PAGES = 3

_TRIM_CHARACTERS = " \t\v\f\r"


def extract_host(url: Column | str) -> Column:
    """Return the lowercased host of a URL, or null if the URL is malformed."""
    return lower(try_parse_url(url, lit("HOST")))


def find_boilerplate_lines(
    docs: DataFrame,
    host: Column | str = "source",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return ``host``, ``line_hash``, ``pages`` and ``host_pages`` for each boilerplate line.

    A line is boilerplate if it appears on more than ``ratio`` of its host's pages and on at least
    ``min_pages`` pages. The minimum stops small sites from losing all their content. Both counts
    use map-side partial aggregation before the shuffle by host and line, so large hosts and
    frequent lines do not cause skew.
    """
    pages = docs.select(_cast_to_string(host).alias("host"), "text").filter(
        col("host").isNotNull()
    )
    host_page_counts = pages.groupBy("host").agg(count("*").alias("host_pages"))
    repeated_lines = (
        pages.select("host", explode(array_distinct(_line_hashes())).alias("line_hash"))
        .filter(col("line_hash") != xxhash64(lit("")))
        .groupBy("host", "line_hash")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    page_ratio = col("pages") / col("host_pages")
    return join_aggregate(repeated_lines, host_page_counts, "host").filter(
        page_ratio > ratio
    )


def remove_boilerplate(
    docs: DataFrame,
    host: Column | str = "source",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return ``doc_id``, ``text`` without boilerplate, ``n_lines`` and ``n_removed`` for each row.

    Lines are split on line feeds and trimmed before comparison. Blank lines and lines whose
    frequency is exactly ``ratio`` are always kept. Null text stays null and has zero lines.
    Every row counts as a page of its host, including empty and duplicate rows. Rows with a null
    host are left unchanged.
    """
    cleaned = _clean_pages(docs, host, ratio, min_pages)
    return cleaned.select("row.doc_id", "text", "n_lines", "n_removed")


def strip_boilerplate(
    docs: DataFrame,
    host: Column | str = "source",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return ``docs`` cleaned as in :func:`remove_boilerplate`, dropping boilerplate-only pages."""
    has_content = (col("n_removed") == 0) | col("text").rlike(r"\S")
    cleaned = _clean_pages(docs, host, ratio, min_pages).filter(has_content)
    return cleaned.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _clean_pages(
    docs: DataFrame, host: Column | str, ratio: float, min_pages: int
) -> DataFrame:
    host = _cast_to_string(host)
    boilerplate = materialize(find_boilerplate_lines(docs, host, ratio, min_pages))
    exploded_lines = docs.select(row_key(host), host.alias("host"), "text").select(
        "key", "host", posexplode(_line_hashes()).alias("number", "line_hash")
    )
    lines_to_remove = (
        exploded_lines.join(
            broadcast_if_small(boilerplate), ["host", "line_hash"], "left_semi"
        )
        .groupBy("key")
        .agg(collect_set("number").alias("removed"))
    )
    pages = join_aggregate(to_keyed_rows(docs, host), lines_to_remove, "key", "left")

    lines = col("lines")
    removed_indices = col("removed")
    keep_indices = array_except(
        sequence(lit(0), array_size(lines) - 1), removed_indices
    )
    cleaned_text = array_join(transform(keep_indices, lambda i: lines[i]), "\n")
    return pages.withColumn("lines", split("row.text", "\n")).select(
        "row",
        when(removed_indices.isNull(), col("row.text"))
        .otherwise(cleaned_text)
        .alias("text"),
        zeroifnull(array_size(lines)).cast("long").alias("n_lines"),
        zeroifnull(array_size(removed_indices)).cast("long").alias("n_removed"),
    )


def _line_hashes() -> Column:
    lines = split("text", "\n")
    return transform(lines, lambda line: xxhash64(btrim(line, lit(_TRIM_CHARACTERS))))


def _cast_to_string(column: Column | str) -> Column:
    return (col(column) if isinstance(column, str) else column).cast("string")
