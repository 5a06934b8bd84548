"""Predict which new applications match their job, so that recruiters can review those first."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, lower, trim, when

from clickledger import defaults
from clickledger.functions import clock
from clickledger.functions.numbers import clamp, nan_to_null
from clickledger.models.evaluation import Prediction, EvaluationMetric
from clickledger.operators.dimensions import build_job_lookup
from clickledger.operators.joins import join_lookup
from clickledger.sources.location import read_tables
from clickledger.workspace import cached, make_unique_path

# Features are hashed into this many buckets, so model size is independent of category cardinality.
NUM_HASHED_FEATURES = 1 << 15

_NEUTRAL_SCORE = 0.5

# The L2 penalty, expressed as the inverse prior variance of a category's effect on the log odds.
_PRIOR_PRECISION = 25.0

# Each iteration scans the full training set. More iterations improve the loss by only about 0.01%.
_MAX_ITERATIONS = 30

# The screening score and boolean features are scaled up so that they are barely regularized.
_SCORE_SCALE = 4.0
_FLAG_SCALE = 2.0


def build_application_features(applications: DataFrame, jobs: DataFrame) -> DataFrame:
    """Build the features available at submission time, plus a ``label`` for reviewed applications."""
    is_labelled = (col("is_review") == 1) & col("is_match").isin(0, 1)
    return join_lookup(applications, build_job_lookup(jobs), "job_id").select(
        col("id").alias("application_id"),
        when(is_labelled, col("is_match").cast("double")).alias("label"),
        *[column.alias(name) for name, column in _build_feature_columns().items()],
    )


def train_match_model(
    features: DataFrame, num_features: int = NUM_HASHED_FEATURES
) -> PipelineModel:
    """Fit an L2-regularized logistic regression on the labelled rows.

    One row with null features is added per class as a prior, so that training succeeds even when
    the data is empty or contains only one class.
    """
    prior_rows = features.sparkSession.range(2, numPartitions=1).select(
        col("id").alias("label")
    )
    training_data = features.dropna(subset="label").unionByName(
        prior_rows, allowMissingColumns=True
    )
    with cached(training_data):
        hasher = FeatureHasher(
            inputCols=list(_build_feature_columns()),
            outputCol="features",
            numFeatures=num_features,
        )
        regression = LogisticRegression(
            regParam=_PRIOR_PRECISION / training_data.count(),
            standardization=False,
            maxIter=_MAX_ITERATIONS,
        )
        return Pipeline(stages=[hasher, regression]).fit(training_data)


def score_applications(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add a ``match_probability`` column. The label is passed through and not used for scoring."""
    match_probability = vector_to_array("probability")[1].alias("match_probability")
    return model.transform(features).select(*features.columns, match_probability)


def train_and_score_holdout(
    applications: DataFrame, jobs: DataFrame, holdout_start: datetime, model_path: str
) -> Prediction:
    """Train on applications before ``holdout_start``, and score the rest with the saved model.

    The baseline ranks by the screening score alone.
    """
    is_training = col("created_date") < clock.timestamp_literal(holdout_start)
    train_match_model(
        build_application_features(applications.filter(is_training), jobs)
    ).save(model_path)
    holdout_features = build_application_features(
        applications.filter(~is_training), jobs
    )
    scored = score_applications(PipelineModel.load(model_path), holdout_features)
    predictions = scored.select("application_id", "match_probability")
    return Prediction(predictions, _evaluate_ranking(scored))


def predict_application_match(
    spark: SparkSession,
    data_dir: str,
    holdout_start: datetime = defaults.HOLDOUT_START,
    model_path: str | None = None,
) -> DataFrame:
    """Predict the match probability of every application in the holdout period.

    The model is saved to ``model_path``, which defaults to a new directory.
    """
    applications, jobs = read_tables(spark, data_dir, "job_application", "job")
    model_path = model_path or make_unique_path(spark, "match-model")
    return train_and_score_holdout(
        applications, jobs, holdout_start, model_path
    ).reported()


def _build_feature_columns() -> dict[str, Column]:
    score = clamp(coalesce(nan_to_null("score"), lit(_NEUTRAL_SCORE)), 0.0, 1.0)
    flags = {
        "is_unscored": nan_to_null("score").isNull(),
        "has_cv": trim("cv_url") != "",
        "is_guest": col("user_id").isNull(),
        "wants_email": col("is_notification_email") == 1,
        "wants_sms": col("is_notification_sms") == 1,
    }
    id_columns = ("publisher_id", "job_id", "campaign_id", "company_id")
    return {
        "screening": (score - _NEUTRAL_SCORE) * _SCORE_SCALE,
        **{
            name: when(flag, _FLAG_SCALE).otherwise(0.0) for name, flag in flags.items()
        },
        **{name: col(name).cast("string") for name in id_columns},
        "city": lower(trim("city")),
    }


def _evaluate_ranking(scored: DataFrame) -> EvaluationMetric:
    score_columns = ("match_probability", "screening")
    with cached(scored.select("label", *score_columns).dropna()) as labelled:
        row_count = labelled.count()
        auc_scores = [
            (
                BinaryClassificationEvaluator(
                    rawPredictionCol=name, numBins=0
                ).evaluate(labelled)
                if row_count
                else None
            )
            for name in score_columns
        ]
    return EvaluationMetric("area under the ROC curve", row_count, *auc_scores)
