"""Predict the conversion share of each job and publisher, including pairs with no history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, log, log1p, try_divide, zeroifnull

from clickledger import defaults
from clickledger.functions import clock
from clickledger.functions.funnel import CLICK, CONVERSION, is_event_type
from clickledger.functions.numbers import fill_nulls_with_zero
from clickledger.models.evaluation import Prediction, EvaluationMetric
from clickledger.models.shrinkage import with_shrunken_rate
from clickledger.operators.dimensions import build_job_lookup
from clickledger.operators.events import PLACEMENT_KEY, funnel_events, has_placement
from clickledger.sources.location import read_tables
from clickledger.workspace import materialize

_LEVELS = (["publisher_id"], ["campaign_id"], ["job_id"], PLACEMENT_KEY)


def estimate_conversion_shares(
    tracking: DataFrame, jobs: DataFrame, holdout_start: datetime
) -> Prediction:
    """Estimate the conversion share of placements with traffic at or after ``holdout_start``.

    Only earlier events are used for training. The baseline predicts the overall training share.
    """
    is_training = col("event_second") < clock.to_epoch_seconds(holdout_start)
    placements = materialize(
        funnel_events(tracking.filter(has_placement()), CLICK, CONVERSION)
        .groupBy(*PLACEMENT_KEY)
        .agg(
            count_if(is_training & is_event_type(CLICK)).alias("past_clicks"),
            count_if(is_training & is_event_type(CONVERSION)).alias("past_conversions"),
            count_if(~is_training & is_event_type(CLICK)).alias("later_clicks"),
            count_if(~is_training & is_event_type(CONVERSION)).alias(
                "later_conversions"
            ),
        )
        .join(build_job_lookup(jobs).select("job_id", "campaign_id"), "job_id", "left")
        .withColumns(fill_nulls_with_zero("campaign_id"))
    )
    estimates = with_shrunken_rate(
        placements, col("past_conversions"), _event_count("past"), _LEVELS
    )
    predictions = estimates.filter(_event_count("later") > 0).select(
        *PLACEMENT_KEY,
        "past_clicks",
        "past_conversions",
        col("rate").alias("conversion_share"),
    )
    return Prediction(predictions, _evaluate_log_loss(estimates))


def predict_conversion_share(
    spark: SparkSession, data_dir: str, holdout_start: datetime = defaults.HOLDOUT_START
) -> DataFrame:
    """Predict the conversion share of each placement that is active in the holdout period."""
    tracking, jobs = read_tables(spark, data_dir, "tracking", "job")
    return estimate_conversion_shares(tracking, jobs, holdout_start).reported()


def _event_count(period: str) -> Column:
    return col(f"{period}_clicks") + col(f"{period}_conversions")


def _evaluate_log_loss(estimates: DataFrame) -> EvaluationMetric:
    def log_loss(share: Column, conversions: Column, clicks: Column) -> Column:
        return -(conversions * log(share) + clicks * log1p(-share))

    conversions = col("later_conversions")
    clicks = col("later_clicks")
    baseline_share = try_divide(F.sum("past_conversions"), F.sum(_event_count("past")))
    holdout_count = zeroifnull(F.sum(_event_count("later")))
    metrics = estimates.agg(
        holdout_count,
        try_divide(F.sum(log_loss(col("rate"), conversions, clicks)), holdout_count),
        try_divide(
            log_loss(baseline_share, F.sum(conversions), F.sum(clicks)), holdout_count
        ),
    )
    return EvaluationMetric("mean log loss", *metrics.first())
