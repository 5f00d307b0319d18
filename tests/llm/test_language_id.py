"""Tests for Kneser-Ney models against the reference formula, and language ID on held-out text."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    read_corpus_table,
    make_documents,
    random_prose,
    assign_fold,
    with_colliding_columns,
)
from tests.support import collect_sorted_rows
from tillhouse.llm import kneser_ney
from tillhouse.llm.language_id import LanguageIdentifier, language_predictions

KNOWN_LANGUAGES = ["aa", "bb", "cc"]


def reference_kneser_ney_probability(counts, ngram):
    """Compute the interpolated Kneser-Ney probability of an n-gram's last character from counts."""
    if not ngram:
        return 1 / kneser_ney.ALPHABET_SIZE
    lower_order_prob = reference_kneser_ney_probability(
        Counter(other[1:] for other in counts), ngram[1:]
    )
    context_counts = [
        count for other, count in counts.items() if other[:-1] == ngram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = np.clip(n1 / max(n1 + 2 * n2, 1), 0.1, 0.9)
    if not context_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def trigrams(text):
    return [f"  {text} "[start : start + 3] for start in range(len(text) + 1)]


def test_cross_entropy_matches_reference_formula():
    ngrams = kneser_ney.NGrams.of(pa.array(["Abra, cadabra!", "", "1 bärbar"]), 3)
    model = kneser_ney.CharacterModel.fit(ngrams.distinct, np.bincount(ngrams.numbers))
    counts = Counter(trigrams("abra cadabra") + trigrams("bärbar"))
    expected = np.mean(
        [
            -np.log2(reference_kneser_ney_probability(counts, ngram))
            for ngram in trigrams("bar zebra")
        ]
    )
    entropies, lengths = kneser_ney.cross_entropies(
        [model], pa.array(["?", "BAR -- zebra"])
    )
    assert entropies.ravel().tolist() == pytest.approx([0, expected])
    assert lengths.tolist() == [0, 10]


def fit_identifier(spark, languages):
    rng = random.Random(0)
    labels = [*languages * 80, None, "letterless", "missing"]
    texts = [random_prose(rng, 60, language) for language in languages * 80] + [
        "unlabelled",
        "12",
        None,
    ]
    return LanguageIdentifier.fit(
        with_colliding_columns(make_documents(spark, texts, lang=labels))
    )


@pytest.fixture(scope="module")
def identifier(spark):
    return fit_identifier(spark, KNOWN_LANGUAGES)


def test_identifies_known_languages_and_rejects_unknown(spark, identifier):
    rng = random.Random(1)
    labels = [*KNOWN_LANGUAGES, "unseen"] * 30
    docs = make_documents(
        spark, [random_prose(rng, 20, label) for label in labels], truth=labels
    )
    predictions = collect_sorted_rows(
        identifier.identify(docs), "truth", "lang_pred", "rejected", "score"
    )
    assert identifier.languages == KNOWN_LANGUAGES
    for true_label, predicted, rejected, score in predictions:
        if true_label == "unseen":
            assert predicted in KNOWN_LANGUAGES and rejected and 0 <= score < 0.5
        else:
            assert predicted == true_label and not rejected and 0.8 < score <= 1


def test_mixed_language_text_is_rejected_only_if_a_language_is_unknown(
    spark, identifier
):
    rng = random.Random(4)
    quoted_languages = ["aa", "cc", "unseen"] * 10
    texts = [
        f"{random_prose(rng, 200, 'bb')} {random_prose(rng, 600, language)}"
        for language in quoted_languages
    ]
    docs = make_documents(spark, texts, quoted=quoted_languages)
    actual = set(collect_sorted_rows(identifier.identify(docs), "quoted", "rejected"))
    assert actual == {("aa", False), ("cc", False), ("unseen", True)}


def test_short_texts_are_not_rejected_due_to_sampling_noise(spark):
    rng = random.Random(3)

    def random_text(letters_by_frequency, n_words):
        word_lengths = rng.choices(range(2, 7), k=n_words)
        return " ".join(
            "".join(rng.choices(letters_by_frequency, range(8, 0, -1), k=n))
            for n in word_lengths
        )

    alphabets = ["abcdefgh", "cdabghef"] * 100
    train_docs = make_documents(
        spark, [random_text(alphabet, 300) for alphabet in alphabets], lang=alphabets
    )
    identifier = LanguageIdentifier.fit(train_docs)
    short_docs = make_documents(
        spark, [random_text(alphabet, 3) for alphabet in alphabets]
    )
    unknown_docs = make_documents(
        spark, [random_text("hgfedcba", 300) for _ in range(50)]
    )
    assert identifier.drop_rejected(short_docs).count() >= 198
    assert identifier.drop_rejected(unknown_docs).count() == 0


def test_single_language_model_rejects_other_languages(spark):
    rng = random.Random(1)
    docs = make_documents(
        spark, [random_prose(rng, 40, "aa"), random_prose(rng, 40, "cc")]
    )
    assert collect_sorted_rows(
        fit_identifier(spark, ["aa"]).drop_rejected(docs), "doc_id"
    ) == [(0,)]


def test_handles_edge_case_rows(spark, identifier):
    rng = random.Random(2)
    mostly_bb_text = random_prose(rng, 5_000, "aa") + random_prose(rng, 200_000, "bb")
    texts = [None, "", "12 ́ ?!", "tarimo", "tarimo", mostly_bb_text]
    docs = with_colliding_columns(make_documents(spark, texts, [0, 1, 2, 3, 3, None]))
    predictions = collect_sorted_rows(
        identifier.identify(docs), "doc_id", "lang_pred", "rejected", "score"
    )
    assert [row[1] for row in predictions] == ["bb", "und", "und", "und", "aa", "aa"]
    assert [row[2:] for row in predictions[1:4]] == [(True, 0.0)] * 3 and predictions[
        4
    ] == predictions[5]
    filtered = identifier.drop_rejected(docs)
    assert (
        filtered.columns == docs.columns
        and collect_sorted_rows(filtered, "score") == [("extra",)] * 3
    )


def test_language_ties_are_broken_alphabetically(spark):
    docs = make_documents(spark, ["same text"] * 2, lang=["zz", "yy"])
    assert (
        collect_sorted_rows(LanguageIdentifier.fit(docs).identify(docs), "lang_pred")
        == [("yy",)] * 2
    )


def test_model_fit_without_labels_rejects_only_texts_with_no_letters(spark):
    empty_docs = make_documents(spark, [], lang=[])
    identifier = LanguageIdentifier.fit(empty_docs)
    predictions = identifier.identify(make_documents(spark, ["word", "42"]))
    assert collect_sorted_rows(predictions, "lang_pred", "rejected") == [
        ("und", False),
        ("und", True),
    ]
    assert identifier.identify(empty_docs).collect() == []


def test_identifies_held_out_corpus_documents(spark, archives):
    true_labels = dict(
        collect_sorted_rows(
            read_corpus_table(archives["sample"], "documents"), "doc_id", "lang"
        )
    )
    predictions = collect_sorted_rows(language_predictions(spark, archives["sample"]))
    assert [row[:2] for row in predictions] == [
        (doc_id, assign_fold(doc_id, 4) == 2) for doc_id in sorted(true_labels)
    ]
    held_out = [row for row in predictions if row[1]]
    assert (
        np.mean(
            [predicted == true_labels[doc_id] for doc_id, _, predicted, *_ in held_out]
        )
        >= 0.99
    )
    assert np.mean([rejected for *_, rejected in held_out]) <= 0.01
