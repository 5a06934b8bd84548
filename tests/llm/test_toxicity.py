import random

import numpy as np
import pytest

from clickledger.llm import gru
from clickledger.llm.jobs import read_table, toxicity_scores
from clickledger.llm.toxicity import (
    SampleBounds,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from clickledger.llm.toxicity_model import Hyperparameters
from tests.llm.corpora import (
    documents,
    sort_rows,
    generate_edge_case_rows,
    generate_text,
)

# These insults and the surrounding texts are synthetic test data.
INSULTS = ["blockheaded", "nincompoop", "dunderhead"]


def generate_toxic_text(rng, num_words):
    words = generate_text(rng, num_words).split() + rng.choices(INSULTS, k=3)
    rng.shuffle(words)
    return " ".join(words)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (n, generate_toxic_text(rng, 40) if n % 5 == 0 else generate_text(rng, 40))
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)]
    labels += [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (9_000, 1),
        (9_001, 0),
        (9_004, 0),
        (777, 1),
    ]
    docs = documents(spark, rows + generate_edge_case_rows(rng))
    return fit_toxicity(
        docs, make_labels_df(spark, labels), settings=Hyperparameters(32, 24, steps=120)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        n: rng.normal(size=w.shape) for n, w in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    logit_grads = rng.normal(size=4)
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    weight_grads, input_grads = gru.backward(
        weights, gru.forward(weights, inputs, mask), logit_grads
    )
    for values, gradient in [
        (inputs, input_grads),
        *((weights[n], weight_grads[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            baseline = gru.forward(weights, inputs, mask).logits @ logit_grads
            values[index] += 1e-7
            perturbed = gru.forward(weights, inputs, mask).logits @ logit_grads
            values[index] -= 1e-7
            assert gradient[index] == pytest.approx(
                (perturbed - baseline) / 1e-7, abs=1e-4
            )


def test_detects_toxicity_at_any_position_and_in_unseen_variants(spark, model, rng):
    clean_text = generate_text(rng, 30_000)
    toxic_text = " ".join(INSULTS)
    texts = [
        f"{toxic_text} {clean_text}",
        f"{clean_text} {toxic_text} {clean_text}",
        f"{clean_text} {toxic_text}",
    ]
    texts += [
        f"{generate_text(rng, 20)} “NINCOMPOOPS”, dunderheads! {generate_text(rng, 20)}"
    ]
    scores = dict(
        score_toxicity(
            documents(spark, enumerate([*texts, clean_text])), model
        ).collect()
    )
    assert [scores[n] >= 0.5 for n in range(5)] == [True] * 4 + [False]


def test_edge_case_rows_are_scored_and_retained(spark, model, rng):
    rows = generate_edge_case_rows(rng)
    scores = score_toxicity(documents(spark, rows), model).collect()
    assert len(scores) == len(rows) and all(0 <= row.score < 0.5 for row in scores)
    assert [row.score for row in scores if row.doc_id in (9_000, 9_001, 9_002)] == [
        0,
        0,
        0,
    ]
    filtered_df = drop_toxic(
        documents(spark, [*rows, (9_005, generate_toxic_text(rng, 30))]), model
    )
    assert sort_rows(filtered_df.collect()) == sort_rows(
        documents(spark, rows).collect()
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "bounds", "score"),
    [
        ([], SampleBounds(), 0.0),
        ([(1, 1)], SampleBounds(), 1.0),
        ([(1, 1), (2, 0)], SampleBounds(clean=1, toxic=1, bytes_per_id=3), 0.5),
    ],
)
def test_score_falls_back_to_toxic_rate_when_sample_lacks_a_class(
    spark, labels, bounds, score
):
    docs = documents(spark, [(1, "some words"), (2, "other words"), (3, None)])
    model = fit_toxicity(docs, make_labels_df(spark, labels), bounds)
    assert sort_rows(score_toxicity(docs, model).collect()) == [
        (1, score),
        (2, score),
        (3, 0.0),
    ]


def test_held_out_accuracy(spark, large_sample_dir):
    held_out_df = toxicity_scores(spark, large_sample_dir).where("held_out")
    labeled_scores = held_out_df.join(
        read_table(spark, large_sample_dir, "labels"), "doc_id"
    ).toPandas()
    assert len(labeled_scores) > 500
    assert labeled_scores.predicted[labeled_scores.toxic == 1].mean() > 0.88
    assert labeled_scores.predicted[labeled_scores.toxic == 0].mean() < 0.015
