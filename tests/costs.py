"""Collect row metrics and query plans for a block of code from a dedicated Spark event log."""

from __future__ import annotations

import json
import tempfile
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def moved_rows(spark: SparkSession) -> Iterator[Counter[str]]:
    """Yield a counter of rows read, shuffled, written and broadcast, populated on exit."""
    totals = Counter()
    with _capture_spark_events(spark) as events:
        yield totals
    broadcast_accum_ids, accum_values = set(), Counter()
    for event in events:
        if plan := event.get("sparkPlanInfo"):
            broadcast_accum_ids.update(_broadcast_row_counters(plan))
        if event["Event"].endswith("DriverAccumUpdates"):
            accum_values |= dict(event["accumUpdates"])
        if metrics := event.get("Task Metrics"):
            totals["read"] += metrics["Input Metrics"]["Records Read"]
            totals["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            totals["written"] += metrics["Output Metrics"]["Records Written"]
    totals["broadcast"] = sum(
        accum_values[accum_id] for accum_id in broadcast_accum_ids
    )


@contextmanager
def joins_per_plan(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list of join counts, one per query plan in the block, populated on exit."""
    join_counts = []
    with _capture_spark_events(spark) as events:
        yield join_counts
    join_counts += [
        _count_joins(event["sparkPlanInfo"])
        for event in events
        if "sparkPlanInfo" in event
    ]


@contextmanager
def _capture_spark_events(spark: SparkSession) -> Iterator[list[dict]]:
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    events = []
    log_dir = Path(tempfile.mkdtemp(prefix="events-"))
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "work", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield events
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events += map(json.loads, (log_dir / "work").read_text().splitlines())


def _count_joins(plan: dict) -> int:
    return ("Join" in plan["nodeName"]) + sum(map(_count_joins, plan["children"]))


def _broadcast_row_counters(plan: dict) -> Iterator[int]:
    if plan["nodeName"] == "BroadcastExchange":
        accum_ids = {
            metric["name"]: metric["accumulatorId"] for metric in plan["metrics"]
        }
        yield accum_ids["number of output rows"]
    for child in plan["children"]:
        yield from _broadcast_row_counters(child)
