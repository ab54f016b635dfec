"""Test the quality and toxicity classifiers: estimator properties, held-out accuracy and edge cases."""

import random
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockcast.llm import quality, queries, supervision, toxicity
from tests.llm.corpus import (
    documents,
    make_labels,
    make_edge_case_rows,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, column, fail_first_task_attempt

CLASSIFIERS = [
    (quality.fit_quality_model, quality.score_quality),
    (toxicity.fit_toxicity_model, toxicity.score_toxicity),
]


def fit_toy_toxicity_model(spark, **options):
    """Fit a model on synthetic texts where only the unigram "grok" and the bigram "go away" are toxic."""
    phrases = ["grok", "go away", "away go", "go on", "far away", "so go", "away we"]
    rows = [
        (
            doc_id,
            f"{make_random_text(doc_id, 30, 50)} {phrases[doc_id % 7]} {make_random_text(-doc_id, 3, 50)}",
        )
        for doc_id in range(700)
    ]
    labels_df = make_labels(
        spark, [(doc_id, int(doc_id % 7 < 2)) for doc_id, _ in rows]
    )
    return toxicity.fit_toxicity_model(documents(spark, rows), labels_df, **options)


@pytest.fixture(scope="module")
def insults(spark):
    return fit_toy_toxicity_model(spark)


def test_class_probabilities_are_normalized_for_every_context(insults):
    models = insults.classes
    unseen = np.array([2])
    tokens = np.concatenate([models.vocabulary, unseen])
    assert len(models.bigrams)
    for context in tokens:
        probabilities = models.probabilities(np.full(len(tokens), context), tokens)
        assert (
            probabilities.sum(axis=0) == pytest.approx(1) and (probabilities >= 0).all()
        )


def test_toxicity_filter_handles_word_order_and_unseen_contexts(spark, insults):
    texts = [
        "please GO AWAY now",
        "never seen before: Grok!",
        "please away go now",
        "never seen before",
        "",
        None,
    ]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    filtered_df = toxicity.drop_toxic(docs, insults)
    assert filtered_df.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in filtered_df.collect()) == [2, 3, 4, 5]


def test_detects_toxic_span_anywhere_in_long_text(spark, insults):
    toxic = " ".join(f"grok {make_random_text(seed, 10)}" for seed in range(6))
    benign = make_random_text(1, 10_000)
    texts = [
        f"{toxic} {benign}",
        f"{benign} {toxic} {make_random_text(2, 10_000)}",
        f"{benign} {toxic}",
        benign,
    ]
    assert [
        row.doc_id
        for row in toxicity.drop_toxic(
            documents(spark, enumerate(texts)), insults
        ).collect()
    ] == [3]


def test_distributed_model_scores_match_in_memory_model(spark, insults):
    distributed_model = fit_toy_toxicity_model(spark, max_in_memory=1)
    assert distributed_model.classes.entries.count() == len(
        insults.classes.vocabulary
    ) + len(insults.classes.bigrams)
    texts = [
        "please GO AWAY now",
        "please away go now",
        f"{make_random_text(1, 900, 50)} grok w1 grok w1 {make_random_text(2, 900)}",
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts, 20), *make_edge_case_rows()])
    )
    distributed_rows, in_memory_rows = (
        toxicity.score_toxicity(fail_first_task_attempt(docs), model)
        .orderBy("doc_id", "text")
        .collect()
        for model in (distributed_model, insults)
    )
    assert [row[:-1] for row in distributed_rows] == [
        row[:-1] for row in in_memory_rows
    ]
    assert [row.score for row in distributed_rows] == pytest.approx(
        [row.score for row in in_memory_rows], rel=1e-6
    )
    empty_df = toxicity.drop_toxic(docs.limit(0), distributed_model)
    assert empty_df.dtypes == docs.dtypes and empty_df.isEmpty()


def test_scores_are_constant_without_discriminative_features(spark):
    docs = documents(spark, [(1, "some words"), (2, "other words"), (3, None)])
    model = toxicity.fit_toxicity_model(docs, make_labels(spark, [(1, 0), (2, 1)]))
    assert (
        len({row.score for row in toxicity.score_toxicity(docs, model).collect()}) == 1
    )


def test_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(0)
    features = rng.random((80, 12)) < 0.4
    scale = rng.normal(size=12)
    labels = (features @ rng.normal(size=12) + rng.normal(size=80) > 0).astype(int)
    weights, bias = quality.dual_coordinate_descent(
        list(map(np.flatnonzero, features)), labels, scale, 0.5, 1e-6
    )

    def objective(params):
        margins = (2 * labels - 1) * (features * scale @ params[:-1] + params[-1])
        return params @ params / 2 + 0.5 * np.maximum(1 - margins, 0).sum()

    solution = np.append(weights, bias)
    assert all(
        objective(solution) <= objective(solution + rng.normal(0, 0.01, 13))
        for _ in range(500)
    )


def test_calibration_recovers_known_parameters_and_handles_separable_classes():
    rng = np.random.default_rng(1)
    margins = rng.normal(size=20_000)
    scaler = supervision.fit_platt_scaler(
        margins, rng.random(20_000) < supervision.PlattScaler(2.0, -1.0)(margins)
    )
    assert (scaler.slope, scaler.intercept) == pytest.approx((2, -1), abs=0.1)
    assert 0 < supervision.fit_platt_scaler(margins, margins > 0).slope < np.inf


@pytest.mark.parametrize(
    ("query", "label", "rare"),
    [(queries.quality_scores, "quality", 0), (queries.toxicity_scores, "toxic", 1)],
)
def test_held_out_precision_and_recall_on_sample(spark, large_dir, query, label, rare):
    scored_df = query(spark, large_dir).where("held_out")
    predictions = scored_df.join(
        queries.read_table(spark, large_dir, "labels"), "doc_id"
    ).toPandas()
    true_positives = (
        (predictions[label] == rare) & (predictions.predicted == rare)
    ).sum()
    assert true_positives >= 0.9 * (predictions[label] == rare).sum()
    assert true_positives >= 0.97 * (predictions.predicted == rare).sum()


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_edge_case_scores_depend_only_on_full_text(spark, fit, score):
    rng = random.Random(2)
    train_rows = [
        (doc_id, make_random_text(doc_id, 30, 40) + " mark" * (doc_id % 2))
        for doc_id in range(100, 300)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id, _ in train_rows] + [
        (None, 1),
        (1, 0),
        (2, None),
        (3, 7),
        (4, 0),
        (4, 1),
    ]
    model = fit(
        with_conflicting_columns(documents(spark, train_rows + make_edge_case_rows())),
        make_labels(spark, labels),
    )
    long_text = make_random_text(rng.random(), 30_000, 40)
    rows = [
        *make_edge_case_rows(),
        (20, long_text),
        (21, f"{long_text} mark"),
        (22, long_text, "elsewhere"),
    ]
    scored_df = score(
        with_conflicting_columns(documents(spark, rows)).withColumn(
            "score", F.lit("stale")
        ),
        model,
    )
    scores = column(scored_df, "score", by="doc_id")
    assert scored_df.count() == len(rows) and all(
        0 <= value <= 1 for value in scores.values()
    )
    assert scores[1] == scores[2] and scores[20] == scores[22] < scores[21]


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_scores_are_constant_when_trained_on_single_class(spark, fit, score):
    docs = documents(spark, [(1, "some words"), (2, "other words"), (3, None)])
    (value,) = {
        row.score
        for row in score(
            docs, fit(docs, make_labels(spark, [(1, 0), (2, 0)]))
        ).collect()
    }
    assert value < 0.3


@pytest.mark.parametrize("broadcast_bound", [1, 100])
def test_label_join_returns_distinct_pairs_with_and_without_broadcast(
    spark, broadcast_bound
):
    docs = documents(spark, [(1, "a"), (2, None), (3, "c"), (4, "a"), (5, "a")])
    labels_df = make_labels(spark, [(1, 0), (1, 1), (2, 0), (4, 1), (5, 0), (9, 1)])
    with mock.patch.object(supervision, "BROADCAST_LABELS", broadcast_bound):
        assert_same_rows(
            supervision.get_labelled_texts(docs, labels_df),
            [("a", 1), ("a", 0), ("", 0)],
        )
