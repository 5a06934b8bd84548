"""Corpus toxicity scoring with a recurrent network trained on a bounded sample."""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, xxhash64

from clickledger.llm.arrays import slice_by_weight
from clickledger.llm.rows import sanitize_text
from clickledger.llm.tasks import (
    BATCH_BYTES,
    Batches,
    map_batches,
    ship_library,
    text_lengths,
)
from clickledger.llm.toxicity_model import Hyperparameters, ToxicityModel
from clickledger.workspace import materialize, scratch_folder

THRESHOLD = 0.5


@dataclass(frozen=True)
class SampleBounds:
    """Limits training to at most ``clean`` and ``toxic`` document ids, sampled by id hash.

    Each class has a text budget of ``bytes_per_id`` times its id limit. Texts that do not fit are
    skipped, never truncated. With the defaults, the training task holds at most 32 MiB of text.
    """

    clean: int = 6656
    toxic: int = 1536
    bytes_per_id: int = 4096


DEFAULT_SAMPLE_BOUNDS = SampleBounds()
DEFAULT_HYPERPARAMETERS = Hyperparameters()


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    bounds: SampleBounds = DEFAULT_SAMPLE_BOUNDS,
    settings: Hyperparameters = DEFAULT_HYPERPARAMETERS,
) -> ToxicityModel:
    """Train a model on the ``docs`` labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Other labels, including nulls, are ignored. An id with conflicting labels is treated as toxic,
    an id with several texts uses the lexicographically smallest, and texts are deduplicated within
    each class. If either class has no examples, the model predicts the fraction of toxic labels.
    Only the trained model is collected to the driver.
    """
    valid_labels = labels.filter(col("toxic").isin(0, 1) & col("doc_id").isNotNull())
    max_label = F.max("toxic").cast("int").alias("toxic")
    with scratch_folder(docs.sparkSession, "toxicity") as scratch_dir:
        doc_labels = materialize(
            valid_labels.groupBy("doc_id").agg(max_label), scratch_dir
        )
        toxic_share = doc_labels.agg(avg("toxic")).first()[0] or 0.0

        def train(batches: Batches) -> Batches:
            model = ToxicityModel(
                *_texts_by_label(batches, bounds), toxic_share, settings
            )
            yield pa.record_batch({"model": [pickle.dumps(model)]})

        (model_row,) = map_batches(
            _sample_training_texts(docs, doc_labels, bounds), train, "model binary"
        ).collect()
    return pickle.loads(model_row.model)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a toxicity ``score`` from 0 to 1 for its full text.

    Null texts and texts without words score 0. Rows are scored independently, without a shuffle,
    so null and duplicate ids are passed through.
    """
    return docs.select(
        "doc_id", _build_score_column(docs.sparkSession, model).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out rows whose toxicity score is at or above ``threshold``."""
    return docs.filter(_build_score_column(docs.sparkSession, model) < threshold)


def _build_score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    ship_library(spark)
    model_broadcast = spark.sparkContext.broadcast(model)

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        chunks = slice_by_weight(text_lengths(texts), BATCH_BYTES)
        return pa.array(
            np.concatenate(
                [model_broadcast.value.score(texts[chunk]) for chunk in chunks]
            )
        )

    return toxicity(sanitize_text())


def _sample_training_texts(
    docs: DataFrame, doc_labels: DataFrame, bounds: SampleBounds
) -> DataFrame:
    def sample_class(label: int, max_ids: int) -> DataFrame:
        return (
            doc_labels.filter(col("toxic") == label)
            .orderBy(xxhash64("doc_id"))
            .limit(max_ids)
        )

    sampled_labels = sample_class(0, bounds.clean).union(sample_class(1, bounds.toxic))
    texts = docs.select("doc_id", sanitize_text()).join(
        broadcast(sampled_labels), "doc_id"
    )
    deduplicated = texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    # An empty placeholder text does not affect training, but makes the task run even with no labels.
    placeholder = docs.sparkSession.range(1, numPartitions=1).select(
        "id", lit(0), lit("")
    )
    return (
        deduplicated.union(placeholder)
        .repartition(1)
        .sortWithinPartitions(xxhash64("text"))
    )


def _texts_by_label(batches: Batches, bounds: SampleBounds) -> list[pa.Array]:
    """Return the distinct texts of each class that fit within its byte budget."""
    remaining_bytes = [
        max_ids * bounds.bytes_per_id for max_ids in (bounds.clean, bounds.toxic)
    ]
    selected: list[dict[bytes, None]] = [{}, {}]
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        for label, text in zip(batch["toxic"].to_pylist(), texts, strict=True):
            if len(text) <= remaining_bytes[label] and text not in selected[label]:
                selected[label][text] = None
                remaining_bytes[label] -= len(text)
    return [pa.array(list(texts), pa.string()) for texts in selected]
