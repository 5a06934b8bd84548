"""Emit alerts when a job group's spend reaches a budget threshold."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, min_by, unix_seconds, zeroifnull

from clickledger import schemas
from clickledger.functions import clock
from clickledger.functions.funnel import CLICK
from clickledger.functions.numbers import round_money, is_positive_finite, nan_to_null
from clickledger.operators.events import funnel_events, filter_by_write_time
from clickledger.operators.running import running_sum, with_running_aggregates
from clickledger.sources.location import Location
from clickledger.sources.stored_table import CommitMetadata, StoredTable
from clickledger.streaming.job import StreamJob, TableUpdate, make_sum_merge
from clickledger.workspace import cached

THRESHOLD_PERCENTS = [50, 80, 100]

ALERTS_SCHEMA = schemas.build_schema(
    group_id=schemas.BIGINT,
    threshold_percent=schemas.INT,
    reached_at=schemas.TIMESTAMP,
    spend=schemas.DOUBLE,
)

_BALANCES_SCHEMA = schemas.build_schema(group_id=schemas.BIGINT, balance=schemas.DOUBLE)


class BudgetAlertJob(StreamJob):
    """Appends one alert per group and threshold, in the batch where spend first reaches it.

    The source must deliver rows in ``ts`` order. The state is one balance per group. Alerts are
    committed before balances are updated, so a replayed batch starts from the same balances.
    """

    def __init__(
        self, spark: SparkSession, source: Location, folder: str, groups: Location
    ) -> None:
        super().__init__(spark, source, folder)
        self.groups = groups
        self.alerts = self.table("alerts", ALERTS_SCHEMA)
        self.balances = self.table("balances", _BALANCES_SCHEMA)

    def rows(self) -> DataFrame:
        return funnel_events(filter_by_write_time(self.tracking()), CLICK).select(
            "group_id", "ts", "bid"
        )

    def prepared(self, batch: DataFrame) -> AbstractContextManager[DataFrame]:
        return cached(batch.groupBy("group_id", "ts").agg(F.sum("bid").alias("cost")))

    def updates(self) -> list[tuple[StoredTable, TableUpdate]]:
        return [(self.alerts, self._raise_alerts), (self.balances, self._move_balances)]

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _raise_alerts(
        self, alerts: StoredTable, costs: DataFrame, metadata: CommitMetadata
    ) -> None:
        running_costs = with_running_aggregates(
            costs,
            {"in_batch": running_sum(col("cost"))},
            keys=["group_id"],
            order=["ts"],
            slice_by=clock.period_index(unix_seconds("ts"), clock.DAY),
        )
        new_alerts = (
            running_costs.join(self._open_thresholds(), "group_id")
            .withColumn("spend", zeroifnull("balance") + col("in_batch"))
            .filter(round_money(nan_to_null("spend")) >= col("amount"))
            .groupBy("group_id", "threshold_percent")
            .agg(F.min("ts").alias("reached_at"), min_by("spend", "ts").alias("spend"))
        )
        alerts.append(new_alerts, metadata)

    def _open_thresholds(self) -> DataFrame:
        """Return thresholds with no alert yet, each with its ``amount`` and the group's balance."""
        amount = round_money(col("budget_group") * col("threshold_percent") / 100)
        return (
            self.groups.read(self.spark, schemas.JOB_GROUP)
            .filter(is_positive_finite("budget_group"))
            .withColumn("threshold_percent", explode(lit(THRESHOLD_PERCENTS)))
            .select(
                col("id").alias("group_id"), "threshold_percent", amount.alias("amount")
            )
            .join(self.alerts.read(), ["group_id", "threshold_percent"], "left_anti")
            .join(self.balances.read(), "group_id", "left")
        )

    def _move_balances(
        self, balances: StoredTable, costs: DataFrame, metadata: CommitMetadata
    ) -> None:
        deltas = costs.select("group_id", col("cost").alias("balance"))
        balances.replace(make_sum_merge("group_id")(balances.read(), deltas), metadata)
