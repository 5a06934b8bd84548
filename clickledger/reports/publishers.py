"""Publisher performance and data-sharing reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    explode,
    from_json,
    get,
    get_json_object,
    last,
    lit,
    md5,
    rank,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    timestamp_seconds,
    try_divide,
    try_parse_json,
    try_variant_get,
    weekday,
    when,
    zeroifnull,
)

from clickledger.functions import clock
from clickledger.functions.funnel import (
    CLICK,
    CONVERSION,
    FUNNEL_COUNTS,
    click_spend,
    count_by_event_type,
)
from clickledger.functions.numbers import sum_columns, fill_nulls_with_zero
from clickledger.operators.dimensions import get_job_owners
from clickledger.operators.events import PLACEMENT_KEY, event_hour, funnel_events
from clickledger.operators.joins import broadcast_if_small
from clickledger.operators.series import fill_series_gaps
from clickledger.sources.location import read_table, read_tables

# Matches the UTC offset prefix of a time zone label, e.g. "(UTC+05:30)".
_UTC_OFFSET_PATTERN = r"\A\(UTC([+-])([0-9]{2}):([0-9]{2})\)"

_TOTAL_COLUMNS = (*FUNNEL_COUNTS, "spend")


def build_scorecard(tracking: DataFrame, publishers: DataFrame) -> DataFrame:
    """Compute reach, spend, cost per conversion and applicant quality per publisher.

    Spend share and cost rank use an unpartitioned window after aggregating to one row per
    publisher.
    """
    traffic = (
        _aggregate_by_placement(tracking)
        .groupBy("publisher_id")
        .agg(count_if(col("job_id") != 0).alias("jobs"), *sum_columns(*_TOTAL_COLUMNS))
    )
    publisher_names = publishers.select(
        col("id").alias("publisher_id"), "publisher_name"
    )
    cost = try_divide("spend", "conversion")
    rank_window = Window.orderBy(F.round(cost, 6).asc_nulls_last())
    global_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    screened_count = col("qualified") + col("unqualified")
    return (
        publisher_names.join(traffic, "publisher_id", "full")
        .withColumns(fill_nulls_with_zero("jobs", *_TOTAL_COLUMNS))
        .withColumns(
            {
                "spend_share": try_divide("spend", F.sum("spend").over(global_window)),
                "cost_per_conversion": cost,
                "qualified_share": try_divide("qualified", screened_count),
                "cost_rank": when(cost.isNotNull(), rank().over(rank_window)),
            }
        )
    )


def build_hourly_series(tracking: DataFrame) -> DataFrame:
    """Build an hourly series per publisher with the latest average bid and rolling 24-hour clicks.

    The series covers every hour from the publisher's first event to its last. The bid is
    forward-filled across hours with events before gaps are filled.
    """
    hourly_totals = (
        funnel_events(tracking)
        .groupBy("publisher_id", event_hour())
        .agg(*count_by_event_type(CLICK, CONVERSION), click_spend())
    )
    running_window = Window.partitionBy("publisher_id").orderBy("event_hour")
    latest_avg_bid = last(try_divide("spend", "clicks"), ignorenulls=True).over(
        running_window
    )
    metric_cols = ["clicks", "conversion", "spend"]

    def build_rolling_columns(window: WindowSpec) -> dict[str, Column]:
        return {"clicks_24h": F.sum("clicks").over(window.rowsBetween(-23, 0))}

    totals_with_bid = hourly_totals.withColumn("last_bid_set", latest_avg_bid)
    return fill_series_gaps(
        totals_with_bid,
        "publisher_id",
        "event_hour",
        metric_cols,
        23,
        build_rolling_columns,
    ).select(
        "publisher_id",
        timestamp_seconds(col("event_hour") * clock.HOUR).alias("hour_start"),
        *metric_cols,
        "last_bid_set",
        "clicks_24h",
    )


def parse_utc_offsets(publishers: DataFrame) -> DataFrame:
    """Parse each publisher's fixed UTC ``offset`` in seconds, or null if its label has none."""
    sign, hours, minutes = (
        regexp_extract("time_zone", _UTC_OFFSET_PATTERN, group) for group in (1, 2, 3)
    )
    abs_offset = (
        hours.try_cast("int") * clock.HOUR + minutes.try_cast("int") * clock.MINUTE
    )
    offset = when(sign == "-", -abs_offset).otherwise(abs_offset)
    return publishers.select(col("id").alias("publisher_id"), offset.alias("offset"))


def build_local_time_heatmap(tracking: DataFrame, publishers: DataFrame) -> DataFrame:
    """Aggregate traffic by publisher, local weekday (1 is Monday) and local hour.

    Falls back to UTC if the time zone is unknown.
    """
    local_seconds = col("event_second") + zeroifnull("offset")
    publisher_clicks = F.sum("clicks").over(Window.partitionBy("publisher_id"))
    return (
        funnel_events(tracking)
        .join(broadcast_if_small(parse_utc_offsets(publishers)), "publisher_id", "left")
        .groupBy(
            "publisher_id",
            (weekday(clock.date_from_epoch(local_seconds)) + 1).alias("local_weekday"),
            clock.hour_from_epoch(local_seconds).alias("local_hour"),
            col("offset").isNotNull().alias("zone_known"),
        )
        .agg(*count_by_event_type(CLICK, CONVERSION), click_spend())
        .withColumn("click_share", try_divide("clicks", publisher_clicks))
    )


def parse_sharing_grants(publishers: DataFrame) -> DataFrame:
    """Extract the distinct integer company IDs from each publisher's ``data_sharing`` JSON array.

    Malformed JSON yields no grants. The parser stops after the first value, so the input's MD5
    digest is appended as a sentinel: the input cannot contain it, and the parser reaches it only
    if the array has no trailing content. Only the IDs are then parsed strictly, so duplicate
    object keys do not invalidate the grants.
    """
    raw_json = col("data_sharing")
    sentinel = md5("data_sharing")
    wrapped_json = concat(lit("["), raw_json, lit(',"'), sentinel, lit('"]'))
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    is_valid_json = (
        get(from_json(wrapped_json, "array<string>", strict_options), 1) == sentinel
    )
    # A JSON path with a single match does not return an array, so prepend two placeholder
    # elements with non-integer IDs.
    padded_json = regexp_replace(raw_json, r"\A\s*\[", '[{"id":""},{"id":""},')
    ids = try_parse_json(when(is_valid_json, get_json_object(padded_json, "$[*].id")))
    exploded_ids = explode(try_variant_get(ids, "$", "array<variant>")).alias("listed")
    return (
        publishers.select(col("id").alias("publisher_id"), exploded_ids)
        .filter(schema_of_variant("listed") == "BIGINT")
        .select("publisher_id", col("listed").try_cast("bigint").alias("company_id"))
        .distinct()
    )


def compute_shared_totals(
    publishers: DataFrame, companies: DataFrame, jobs: DataFrame, tracking: DataFrame
) -> DataFrame:
    """Aggregate each publisher's traffic for exactly the companies on its data-sharing list."""
    grant_keys = ["publisher_id", "company_id"]
    placement_totals = _aggregate_by_placement(tracking).join(
        get_job_owners(jobs), "job_id"
    )
    company_names = companies.select(
        col("id").alias("company_id"), col("name").alias("company_name")
    )
    return (
        parse_sharing_grants(publishers)
        .join(
            placement_totals.groupBy(*grant_keys).agg(*sum_columns(*_TOTAL_COLUMNS)),
            grant_keys,
            "left",
        )
        .join(company_names, "company_id", "left")
        .withColumns(fill_nulls_with_zero(*_TOTAL_COLUMNS))
        .select(*grant_keys, "company_name", *_TOTAL_COLUMNS)
    )


def publisher_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report metrics for all publishers, ranked by cost per conversion."""
    return build_scorecard(
        *read_tables(spark, data_dir, "tracking", "master_publisher")
    )


def build_publisher_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled hourly time series per publisher for charting."""
    return build_hourly_series(read_table(spark, data_dir, "tracking"))


def publisher_local_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each publisher's traffic by local weekday and hour."""
    return build_local_time_heatmap(
        *read_tables(spark, data_dir, "tracking", "master_publisher")
    )


def publisher_data_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the company metrics that each publisher is authorized to access."""
    tables = read_tables(
        spark, data_dir, "master_publisher", "company", "job", "tracking"
    )
    return compute_shared_totals(*tables)


def _aggregate_by_placement(tracking: DataFrame) -> DataFrame:
    return (
        funnel_events(tracking)
        .groupBy(*PLACEMENT_KEY)
        .agg(*count_by_event_type(), click_spend())
    )
