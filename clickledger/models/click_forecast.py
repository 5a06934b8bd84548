"""Forecast each campaign's daily clicks for the next week.

A forecast is the campaign's recent level times the platform-wide weekday seasonality factor. The
level is an exponentially weighted mean of the campaign's deseasonalized daily clicks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    least,
    lit,
    median,
    sequence,
    zeroifnull,
)

from clickledger import defaults
from clickledger.functions import clock
from clickledger.functions.funnel import CLICK, count_by_event_type
from clickledger.functions.numbers import sum_columns
from clickledger.models.evaluation import Prediction, EvaluationMetric
from clickledger.operators.events import event_date, funnel_events
from clickledger.sources.location import read_table
from clickledger.workspace import materialize

DAYS_PER_WEEK = 7
HALF_LIFE_DAYS = 5.0

# Cap each day at this multiple of the other days' level, plus a margin for small campaigns, so
# that a single spike of bot or duplicate clicks does not inflate the whole week's forecast.
_SPIKE_FACTOR = 2.5
_SPIKE_MARGIN = 10.0


def build_weekly_forecast(
    tracking: DataFrame, start_date: date, half_life_days: float = HALF_LIFE_DAYS
) -> Prediction:
    """Forecast seven days from ``start_date`` for each campaign with earlier clicks.

    Only those earlier clicks are used for training. The baseline is a seasonal naive forecast that
    repeats the same weekday of the previous week.
    """
    daily_clicks = materialize(
        funnel_events(tracking.filter(col("campaign_id") != 0), CLICK)
        .groupBy("campaign_id", event_date())
        .agg(*count_by_event_type(CLICK))
    )
    history = daily_clicks.filter(col("event_date") < start_date)
    seasonality = _estimate_weekday_seasonality(history)
    previous_week = history.select(
        "campaign_id",
        date_add("event_date", DAYS_PER_WEEK).alias("forecast_date"),
        col("clicks").alias("last_week_clicks"),
    )
    forecast_dates = sequence(
        lit(start_date), date_add(lit(start_date), DAYS_PER_WEEK - 1)
    )
    forecast = (
        _estimate_levels(history, seasonality, start_date, half_life_days)
        .withColumn("forecast_date", explode(forecast_dates))
        .join(previous_week, ["campaign_id", "forecast_date"], "left")
        .select(
            "campaign_id",
            "forecast_date",
            zeroifnull("last_week_clicks").alias("last_week_clicks"),
            (col("level") * seasonality[F.weekday("forecast_date")]).alias(
                "forecast_clicks"
            ),
        )
    )
    return Prediction(forecast, _evaluate_squared_error(forecast, daily_clicks))


def forecast_campaign_clicks(
    spark: SparkSession, data_dir: str, start_date: date = defaults.FORECAST_START
) -> DataFrame:
    """Forecast each campaign's clicks for the week from ``start_date``, for budget planning."""
    return build_weekly_forecast(
        read_table(spark, data_dir, "tracking"), start_date
    ).reported()


def _estimate_weekday_seasonality(history: DataFrame) -> Column:
    """Return seven weekday factors, Monday first, with a mean of 1. Unobserved weekdays get 1.

    Each date is normalized by its week's mean. The median across weeks is robust to outliers.
    """
    week_window = Window.partitionBy(clock.truncate_to_week(col("event_date")))
    medians = dict(
        history.groupBy("event_date")
        .agg(*sum_columns("clicks"))
        .withColumn("relative", col("clicks") / avg("clicks").over(week_window))
        .groupBy(F.weekday("event_date"))
        .agg(median("relative"))
        .collect()
    )
    average = sum(medians.values()) / len(medians) if medians else 1.0
    return lit(
        [medians.get(weekday, average) / average for weekday in range(DAYS_PER_WEEK)]
    )


def _estimate_levels(
    history: DataFrame, seasonality: Column, start_date: date, half_life: float
) -> DataFrame:
    """Estimate each campaign's level. Zero-click days need no rows; they only affect weights."""
    decay = 0.5 ** (1 / half_life)
    campaign_window = Window.partitionBy("campaign_id")
    age_days = datediff(lit(start_date), "event_date")
    days_observed = greatest(F.max(age_days).over(campaign_window), lit(DAYS_PER_WEEK))
    weight = (1 - decay) * decay ** (age_days - 1) / (1 - decay**days_observed)
    deseasonalized = col("clicks") / seasonality[F.weekday("event_date")]
    weighted = col("weight") * deseasonalized
    other_days_level = (F.sum(weighted).over(campaign_window) - weighted) / (
        1 - col("weight")
    )
    spike_cap = _SPIKE_FACTOR * other_days_level + _SPIKE_MARGIN
    return (
        history.withColumn("weight", weight)
        .withColumn("calmed", least(deseasonalized, spike_cap))
        .groupBy("campaign_id")
        .agg(F.sum(col("weight") * col("calmed")).alias("level"))
    )


def _evaluate_squared_error(
    forecast: DataFrame, daily_clicks: DataFrame
) -> EvaluationMetric:
    actual = daily_clicks.withColumnRenamed("event_date", "forecast_date")
    prediction_columns = ("forecast_clicks", "last_week_clicks")
    errors = [
        F.sum((col(name) - zeroifnull("clicks")) ** 2) for name in prediction_columns
    ]
    joined = forecast.join(actual, ["campaign_id", "forecast_date"], "left")
    return EvaluationMetric(
        "summed squared error", *joined.agg(count("*"), *errors).first()
    )
