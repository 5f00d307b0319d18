"""Tests for the label model against known accuracies and the classifier against held-out labels."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    read_corpus_table,
    make_documents,
    random_prose,
    with_colliding_columns,
    random_words,
)
from tests.support import collect_sorted_rows
from tillhouse.llm.quality import QualityClassifier, quality_scores
from tillhouse.llm.weak_labels import LabelModel, with_measures


def random_low_quality_text(rng):
    """Generate deliberately low-quality text: symbol-heavy, all caps or a single repeated word."""
    noisy_texts = [
        " #$% ".join(random_words(rng, 80)),
        "!! ".join(random_words(rng, 80)).upper(),
    ]
    return rng.choice([*noisy_texts, " ".join(random_words(rng, 1) * 80)])


def test_em_recovers_labeller_accuracies_without_ground_truth(spark):
    rng = np.random.default_rng(0)
    y_true = rng.random(40_000) < 0.8
    true_accuracies = {
        "a": (0.9, 0.95),
        "b": (0.6, 0.99),
        "c": (0.8, 0.7),
        "coin": (0.5, 0.5),
    }
    votes = {
        name: pa.array(
            y_true
            == (rng.random(len(y_true)) < np.where(y_true, sensitivity, specificity)),
            mask=rng.random(len(y_true)) < 0.2,
        )
        for name, (specificity, sensitivity) in true_accuracies.items()
    }
    votes_df = spark.createDataFrame(pa.table({"truth": y_true, **votes}))
    labellers = {name: col(name) for name in true_accuracies}
    model = LabelModel.fit(votes_df, labellers)
    assert model.good_share == pytest.approx(0.8, abs=0.02)
    for name, accuracies in true_accuracies.items():
        assert model.accuracies[name] == pytest.approx(accuracies, abs=0.03)
    is_correct = (model.posterior(labellers) > 0.5) == col("truth")
    assert votes_df.filter(is_correct).count() > 0.92 * len(y_true)


def test_text_metrics_match_hand_computed_values(spark):
    (row,) = with_measures(make_documents(spark, ["Go go GO! ## 42."])).collect()
    assert (row.n_words, row.stutter_share, row.top_word_share) == (5, 0.2, 0.4)
    assert (row.ragged_word_share, row.sentence_end_share) == (0.2, 0.4)
    assert (row.symbol_share, row.digit_share, row.upper_share) == (
        2 / 12,
        2 / 12,
        3 / 12,
    )


def test_scores_unseen_and_edge_case_texts(spark):
    rng = random.Random(0)
    texts = [
        random_prose(rng, 80) if n % 5 else random_low_quality_text(rng)
        for n in range(600)
    ] + [None, ""]
    train_df = with_colliding_columns(make_documents(spark, texts))
    classifier = QualityClassifier.fit(train_df, training_documents=400)
    clean_text = random_prose(rng, 50)
    long_text = random_prose(rng, 300_000)
    texts = [
        clean_text,
        clean_text,
        long_text,
        random_low_quality_text(rng),
        clean_text + " #$%" * 9000,
        None,
        "",
        " \n",
    ]
    docs = with_colliding_columns(make_documents(spark, texts, [None, *range(7)]))
    scores = [
        score
        for _, score in collect_sorted_rows(
            classifier.score(docs), "doc_id", "quality_score"
        )
    ]
    assert scores[0] == scores[1] and min(scores[:3]) > 0.8 and max(scores[3:5]) < 0.2
    assert scores[5:] == [0.0] * 3


def test_clean_corpus_has_no_low_scores(spark):
    rng = random.Random(0)
    docs = make_documents(
        spark, [random_prose(rng, rng.choice([1, 10, 200])) for _ in range(200)]
    )
    assert (
        QualityClassifier.fit(docs).score(docs).filter("quality_score < 0.9").isEmpty()
    )


def test_classifier_fitted_on_empty_corpus_returns_neutral_score(spark):
    classifier = QualityClassifier.fit(make_documents(spark, []))
    assert collect_sorted_rows(
        classifier.score(make_documents(spark, ["word"])), "quality_score"
    ) == [(0.5,)]
    assert classifier.score(make_documents(spark, [])).collect() == []


def test_corpus_predictions_match_held_out_labels(spark, archives):
    predictions = dict(
        collect_sorted_rows(quality_scores(spark, archives["sample"]), "doc_id", "kept")
    )
    labels = collect_sorted_rows(
        read_corpus_table(archives["sample"], "labels"), "doc_id", "quality"
    )
    for quality, min_recall in ((1, 0.99), (0, 0.95)):
        assert (
            np.mean(
                [
                    predictions[doc_id] == quality
                    for doc_id, label in labels
                    if label == quality
                ]
            )
            >= min_recall
        )
