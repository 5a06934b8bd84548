"""Cluster jobs by volume, price and conversion share, so that bids can be managed per segment."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, greatest, lit, log, log1p, when

from clickledger.functions.funnel import (
    CLICK,
    CONVERSION,
    click_spend,
    count_by_event_type,
)
from clickledger.functions.numbers import is_finite
from clickledger.operators.events import funnel_events
from clickledger.sources.location import read_table
from clickledger.workspace import materialize, make_unique_path

FEATURES = ("log_clicks", "log_price", "conversion_share")


def build_job_features(tracking: DataFrame, min_clicks: int = 10) -> DataFrame:
    """Compute the clustering features for each job with at least ``min_clicks`` clicks."""
    cost_per_click = greatest(col("spend") / col("clicks"), lit(0.0))
    conversion_share = col("conversion") / (col("clicks") + col("conversion"))
    return (
        funnel_events(tracking.filter(col("job_id") != 0), CLICK, CONVERSION)
        .groupBy("job_id")
        .agg(*count_by_event_type(CLICK, CONVERSION), click_spend())
        .filter(col("clicks") >= min_clicks)
        .select("job_id", log("clicks"), log1p(cost_per_click), conversion_share)
        .toDF("job_id", *FEATURES)
    )


def train_segments(
    features: DataFrame, num_segments: int = 5, seed: int = 1
) -> PipelineModel:
    """Scale features to unit variance, which zeroes out constant ones, and fit k-means."""
    scaler = StandardScaler(inputCol="point", outputCol="scaled")
    kmeans = KMeans(
        featuresCol="scaled",
        predictionCol="segment",
        k=num_segments,
        seed=seed,
        maxIter=100,
        tol=5e-3,
    )
    return Pipeline(stages=[scaler, kmeans]).fit(_with_feature_vector(features))


def assign_segments(model: PipelineModel, features: DataFrame) -> DataFrame:
    return model.transform(_with_feature_vector(features)).select(
        *features.columns, "segment"
    )


def segment_jobs(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Assign each job with at least ten clicks to one of five segments.

    The fitted pipeline is saved to ``model_path`` (a new directory by default), so that new jobs
    can be assigned without retraining. Training is skipped if all feature vectors are identical.
    """
    features = materialize(build_job_features(read_table(spark, data_dir, "tracking")))
    if _with_feature_vector(features).select("point").distinct().limit(2).count() < 2:
        return features.withColumn("segment", lit(0))
    model = train_segments(features)
    model.save(model_path or make_unique_path(spark, "segment-model"))
    return assign_segments(model, features)


def _with_feature_vector(features: DataFrame) -> DataFrame:
    """Add the feature vector, replacing non-finite values (e.g. from an invalid bid) with 0."""
    values = [when(is_finite(name), col(name)).otherwise(0.0) for name in FEATURES]
    return features.withColumn("point", array_to_vector(array(*values)))
