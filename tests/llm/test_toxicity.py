"""Test toxicity scoring on held-out texts. The toxic examples are synthetic."""

import random

import numpy as np
import pytest

from drainsift.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    DOC_SCHEMA,
    insulting,
    prose,
    count_shuffles,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def make_labelled_texts(seed, count):
    rng = random.Random(seed)
    labels = [int(i % 6 == 0) for i in range(count)]
    return [
        (insulting if is_toxic else prose)(rng, rng.randint(60, 300))
        for is_toxic in labels
    ], labels


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = make_labelled_texts(1, 600)
    docs = [
        *enumerate(texts),
        (0, texts[0]),
        (None, "no id"),
        (700, None),
        (701, ""),
        (702, "odd label"),
    ]
    labels = [
        *enumerate(labels),
        (0, 0),
        (1, None),
        (None, 1),
        (700, 0),
        (701, 0),
        (702, 5),
        (999, 1),
    ]
    return fit_toxicity(
        with_conflicting_columns(
            spark.createDataFrame(docs, DOC_SCHEMA), "toxic", "fold"
        ),
        with_conflicting_columns(spark.createDataFrame(labels, LABEL_SCHEMA), "text"),
        sample_rows=400,
    )


def test_classifies_held_out_texts(model):
    texts, labels = make_labelled_texts(2, 600)
    predicted = model.scores(texts) >= 0.7
    is_toxic = np.array(labels, bool)
    assert predicted[is_toxic].mean() > 0.95 and predicted[~is_toxic].mean() < 0.01


def test_scores_are_independent_of_batching(model):
    texts, _ = make_labelled_texts(3, 20)
    assert model.scores(texts) == pytest.approx(
        [model.scores([text])[0] for text in texts]
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    rng = random.Random(4)
    toxic = insulting(rng, 100)
    clean = prose(rng, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, toxic),
        (3, toxic),
        (None, toxic),
        (4, clean),
        (5, f"{clean} {insulting(rng, 90_000)}"),
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOC_SCHEMA), "score")
    scores = [row.score for row in score_toxicity(docs, model).collect()]
    assert (
        0 < scores[0] == scores[1] == min(scores)
        and scores[2] == scores[3] == scores[4] <= 1
    )
    filtered = drop_toxic(docs, model, 0.7)
    assert (
        filtered.select("doc_id", "score").collect()
        == [(1, "mine"), (2, "mine"), (4, "mine")]
        and count_shuffles(filtered) == 0
    )


def test_scores_are_calibrated_to_class_prior_before_sampling(spark):
    df = spark.range(1000).selectExpr(
        "id AS doc_id", "md5(string(id)) AS text", "int(id < 100) AS toxic"
    )
    assert fit_toxicity(df, df, sample_rows=50).scores(["anything"]) == pytest.approx(
        [0.1], abs=0.01
    )


@pytest.mark.parametrize("rows, labels", [([], []), ([(1, "some words")], [(1, 0)])])
def test_keeps_all_rows_when_trained_without_toxic_examples(spark, rows, labels):
    docs = spark.createDataFrame(rows, DOC_SCHEMA)
    assert (
        drop_toxic(
            docs, fit_toxicity(docs, spark.createDataFrame(labels, LABEL_SCHEMA)), 0.7
        ).collect()
        == rows
    )
