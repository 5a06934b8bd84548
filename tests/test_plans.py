"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from clickledger import schemas
from clickledger.operators import hourly, joins
from clickledger.operators.ranking import top_per_group
from clickledger.plans.event_log import extract_new_events, latest_event_time
from clickledger.plans.fact import hourly_fact, merge_metrics
from clickledger.reports.campaigns import group_budget_pacing
from clickledger.reports.publishers import build_hourly_series
from tests.builders import make_event, make_df, write_data_dir
from tests.comparison import assert_same_table, collect_sorted_rows

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def make_skewed_df(spark, hot_key):
    """Return a DataFrame in which half the rows share ``hot_key``."""
    key = when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id") % 5_000)
    return spark.range(120_000, numPartitions=32).withColumn("key", key)


def largest_task_share(df):
    """Return the fraction of rows in the largest partition.

    Rows are counted on the driver because an extra shuffle would change the plan.
    """
    partition_ids = df.withColumn("task", spark_partition_id()).toPandas().task
    return partition_ids.value_counts(normalize=True).max()


def test_hourly_fact_scans_log_once_and_shuffles_only_partial_aggregates(
    spark, sample_dir, plan_of
):
    plan = plan_of(hourly_fact(spark, sample_dir))
    assert plan.count("tracking.parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert re.search(r"Exchange hashpartitioning.*\n.*HashAggregate.*partial_sum", plan)
    assert "Python" not in plan and "Sort" not in plan


def test_merge_metrics_uses_one_scan_and_one_shuffle(spark, sample_dir, plan_of):
    merged_df = merge_metrics(spark, sample_dir)
    merged_df.collect()
    final_plan = plan_of(merged_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("tracking.parquet") == final_plan.count("+- Exchange") == 1


@pytest.mark.parametrize("partitions", ["2", "10"])
def test_merge_metrics_bounds_task_size_for_large_logs(
    spark, tmp_path, configure, monkeypatch, plan_of, partitions
):
    configure({"spark.sql.shuffle.partitions": partitions})
    event_types = ["click", "click", "conversion", "qualified", "unqualified"] * 400
    events = [
        make_event("2024-01-01", event_type, job_id=n // 2)
        for n, event_type in enumerate(event_types)
    ]
    data_dir = write_data_dir(tmp_path, tracking=events)
    single_task_df = merge_metrics(spark, data_dir)
    monkeypatch.setattr(hourly, "EVENTS_PER_TASK", 200)
    merged_df = merge_metrics(spark, data_dir)
    assert len(merged_df.collect()) == 1_000
    final_plan = plan_of(merged_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("tracking.parquet") == 1
    assert largest_task_share(merged_df) < 0.2
    assert_same_table(merged_df, single_task_df)


def test_hourly_series_avoids_skew_from_outlier_timestamp(spark):
    series_df = build_hourly_series(
        make_df(
            spark,
            schemas.TRACKING,
            [make_event("1582-10-15"), make_event("2024-01-01")],
        )
    )
    by_partition = series_df.withColumn("task", spark_partition_id()).groupBy("task")
    hour_counts = [
        count for _, count in by_partition.agg(F.count("clicks_24h")).collect()
    ]
    assert sum(hour_counts) == 3_867_601 and max(hour_counts) < sum(hour_counts) / 4


def test_cursor_filter_is_pushed_down(spark, sample_dir, plan_of):
    plan = plan_of(extract_new_events(spark, sample_dir))
    assert re.search(r"PushedFilters: \[.*GreaterThan\(ts,", plan)


def test_event_type_filter_is_pushed_down_and_unused_columns_are_pruned(
    spark, sample_dir, plan_of
):
    plan = plan_of(group_budget_pacing(spark, sample_dir))
    assert "EqualTo(custom_track,click)" in plan
    assert (
        "struct<create_time:string,bid:double,custom_track:string,group_id:bigint>"
        in plan
    )
    assert "struct<create_time:string>" in plan_of(latest_event_time(spark, sample_dir))


def test_top_per_group_applies_limit_before_shuffle(spark, plan_of):
    plan = plan_of(top_per_group(make_skewed_df(spark, 8), ["key"], ["id"], 5, "place"))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("size", [joins.BROADCAST_ROWS, joins.BROADCAST_ROWS + 1])
def test_lookup_is_broadcast_only_within_row_threshold(spark, configure, plan_of, size):
    configure(SHUFFLE_JOIN_CONF)
    lookup_df = joins.broadcast_if_small(spark.range(size).toDF("key"))
    is_broadcast = "Broadcast" in plan_of(
        make_skewed_df(spark, 8).join(lookup_df, "key")
    )
    assert is_broadcast == (size <= joins.BROADCAST_ROWS)


@pytest.mark.parametrize(
    ("hot_key", "how"), [(8, "inner"), (-1, "left"), (None, "left")]
)
def test_salted_join_reduces_skew_and_matches_plain_join(
    spark, configure, hot_key, how
):
    configure({**SHUFFLE_JOIN_CONF, "spark.sql.adaptive.skewJoin.enabled": "false"})
    df = make_skewed_df(spark, hot_key)
    lookup_df = spark.range(4_000).select(
        col("id").alias("key"), (col("id") * 2).alias("twice")
    )
    salted_df = joins.join_salted(df, lookup_df, "key", how)
    plain_df = df.join(lookup_df, "key", how)
    assert_same_table(salted_df, plain_df)
    assert largest_task_share(salted_df) < 0.25 < 0.5 < largest_task_share(plain_df)


def test_join_aggregate_lets_aqe_split_skewed_partitions(spark, configure):
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.shuffle.partitions": "16",
    }
    configure({**SHUFFLE_JOIN_CONF, **small_partition_conf})
    df = make_skewed_df(spark, 8)
    joined_df = joins.join_aggregate(df, df.groupBy("key").count(), "key")
    assert collect_sorted_rows(joined_df.where("id = 0"), "count") == [(60_000,)]
    assert largest_task_share(joined_df) < 0.25
