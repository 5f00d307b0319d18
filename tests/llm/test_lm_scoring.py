"""Tests for maximum-entropy model normalisation, training and base score parity with SQL."""

import math
import pickle
import random
import time
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    run_duckdb_query,
    read_corpus_table,
    make_documents,
    assign_fold,
    with_colliding_columns,
)
from tests.support import collect_sorted_rows
from tillhouse.llm import arrays, lm_scoring, rare_tokens
from tillhouse.llm.lm_scoring import LanguageModel
from tillhouse.llm.maxent import OUTCOMES, WIDTH, MaxEnt


def test_probabilities_sum_to_one_before_and_after_training():
    rng = np.random.default_rng(0)
    prior_weights = rng.random(OUTCOMES) + 0.01
    model = MaxEnt.untrained(prior_weights, templates=2, bucket_bits=10)
    context = arrays.splitmix64(np.ones((2, OUTCOMES)))
    all_outcomes = np.arange(OUTCOMES)
    assert 10 ** model.log10_probabilities(context, all_outcomes) == pytest.approx(
        prior_weights / prior_weights.sum(), rel=1e-4
    )
    train_contexts = rng.integers(3, size=50_000)
    model.learn(
        arrays.splitmix64(np.stack([train_contexts, train_contexts])),
        train_contexts * 100,
    )
    probs = 10 ** model.log10_probabilities(context, all_outcomes)
    assert probs.sum() == pytest.approx(1, rel=1e-4) and probs[100] > 0.8


@pytest.mark.parametrize("contexts", [1, 300, 1 << 40])
def test_gradient_step_accumulates_updates_for_repeated_rows(contexts):
    rng = np.random.default_rng(0)
    model = MaxEnt.untrained(np.ones(WIDTH), templates=2, bucket_bits=14)
    model.weights[:] = rng.normal(size=model.weights.shape)
    features = rng.integers(contexts, size=(2, 4000))
    outcomes = rng.integers(WIDTH, size=4000)
    row_indices = features % model.buckets + [[0], [model.buckets]]
    expected = model.weights.copy()
    exp_logits = np.exp(expected[row_indices].sum(axis=0))
    gradient = (
        exp_logits / exp_logits.sum(axis=1, keepdims=True) - np.eye(WIDTH)[outcomes]
    )
    update_counts = np.bincount(row_indices.ravel())[row_indices, None]
    np.subtract.at(
        expected,
        row_indices,
        np.float32(gradient / (np.sqrt(update_counts) + update_counts)),
    )
    model.learn(features, outcomes)
    np.testing.assert_allclose(model.weights, expected, atol=1e-4)


def test_unpickled_model_uses_scatter_add_only_for_repeated_rows():
    model = pickle.loads(pickle.dumps(MaxEnt.untrained(np.ones(WIDTH), 1, 14))).copy()
    contexts = np.arange(4000) % 3990
    with patch.object(np, "add", wraps=np.add) as mock_add:
        model.learn(contexts[None], contexts % WIDTH)
    scatter_calls = [call.args for call in mock_add.at.call_args_list]
    assert (
        sum(len(indices) for _, indices, _ in scatter_calls)
        <= len(contexts) + 10 * WIDTH
    )
    assert all(target.dtype is values.dtype for target, _, values in scatter_calls)
    assert model.weights.any(axis=1).sum() == 3990


@pytest.mark.parametrize("size", [0, 1, 5, 3000])
def test_hash_index_finds_only_indexed_keys(size):
    boundary_keys = np.array([1, 0, 2, 2**64 - 2, 3, 2**64 - 1], np.uint64)
    lookup_keys = np.append(boundary_keys, arrays.splitmix64(np.arange(5000)))
    keys = np.sort(lookup_keys[:size])
    position_by_key = {key: position for position, key in enumerate(keys.tolist())}
    actual = arrays.HashIndex(keys).positions(lookup_keys)
    assert actual.tolist() == [
        position_by_key.get(value, -1) for value in lookup_keys.tolist()
    ]


def test_learns_word_order_and_skip_gram_context_across_tasks(spark):
    rng = random.Random(0)

    def make_text(closing_key_fn):
        """Generate word triples where the first word determines the last and the middle is random."""
        keys = rng.choices(range(8), k=100)
        return " ".join(
            f"open{n} gap{rng.randrange(200)} close{closing_key_fn(n)}" for n in keys
        )

    model = LanguageModel.fit(
        make_documents(spark, [make_text(lambda n: n) for _ in range(900)])
    )
    scored_df = model.score(
        make_documents(spark, [make_text(lambda n: n), make_text(lambda n: 7 - n)])
    )
    (_, base_score, matched_score), (_, _, mismatched_score) = collect_sorted_rows(
        scored_df, "doc_id", "base_score", "score"
    )
    optimal_score = -100 * math.log10(8 * 200)
    assert (
        base_score + 150 < matched_score < optimal_score
        and mismatched_score < matched_score - 100
    )


@pytest.mark.parametrize("count", [1, 2, 33, 40_000])
def test_probabilities_sum_to_one_for_any_outcome_count(count):
    rng = np.random.default_rng(0)
    model = MaxEnt.untrained(
        rng.random(count) + 0.01, 1, 10, kinds=rng.integers(5, size=count)
    )
    model.learn(arrays.splitmix64(np.ones((1, 50_000))), np.full(50_000, count - 1))
    probs = 10 ** model.log10_probabilities(
        arrays.splitmix64(np.ones((1, count))), np.arange(count)
    )
    assert probs.sum() == pytest.approx(1, rel=1e-4) and probs.argmax() == count - 1


@pytest.mark.parametrize("head_tokens", [1100, 1 << 19], ids=["shuffled", "broadcast"])
def test_distinguishes_rare_words_with_same_suffix(spark, monkeypatch, head_tokens):
    common_text = " ".join(f"word{n}" for n in range(1099))
    seen_bigrams = ["baking word1", "sailing word2", "word3 baking", "word4 sailing"]
    swapped_bigrams = ["sailing word1", "baking word2", "word3 sailing", "word4 baking"]
    train_df = make_documents(spark, [common_text] * 150 + seen_bigrams * 60)
    model = LanguageModel.fit(train_df, head_tokens=head_tokens)

    def compute_scores():
        scored_df = model.score(make_documents(spark, seen_bigrams + swapped_bigrams))
        return [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]

    scores = compute_scores()
    context_margin, outcome_margin = (
        np.subtract(scores[:4], scores[4:]).reshape(2, 2).sum(axis=1)
    )
    assert context_margin > 0.5 and outcome_margin > 0.5
    monkeypatch.setattr(rare_tokens, "_PORTION_TOKENS", 2)
    assert compute_scores() == pytest.approx(scores)


def test_weight_update_cleans_up_shuffle_files(spark):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    def make_examples(texts):
        return arrays.splitmix64(np.ones((1, len(texts)))), np.zeros(
            len(texts), np.int64
        )

    texts_df = make_documents(spark, ["a"] * 100).select("text")
    files_before = list_shuffle_files()
    model = MaxEnt.untrained(np.ones(2), 1, 10).trained_on(texts_df, make_examples)
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert model.visits.any() and not list_shuffle_files() - files_before


def test_bucket_count_grows_with_corpus_size(spark):
    small_model, large_model = (
        LanguageModel.fit(make_documents(spark, ["a " * n_tokens]), updates=0).maxent
        for n_tokens in (1000, 50_000)
    )
    assert large_model.buckets > small_model.buckets
    assert all(
        np.diff([lm_scoring._bucket_bits(10**power) for power in range(7, 13)]) > 0
    )


@pytest.mark.parametrize("head_tokens", [0, 1, 100])
def test_edge_case_rows_have_exact_counts_for_any_broadcast_size(spark, head_tokens):
    train_df = with_colliding_columns(make_documents(spark, ["a A b", "a É", None, ""]))
    model = LanguageModel.fit(train_df, head_tokens=head_tokens)
    texts = [None, "", "B é", "B é", "a b " * 200_000]
    ids = [None, 1, 2, 2, 3]
    actual = collect_sorted_rows(
        model.score(with_colliding_columns(make_documents(spark, texts, ids)))
    )
    logp_a, logp_b, logp_eos, logp_unk = (
        math.log10((count + 0.5) / (9 + 0.5 * 5)) for count in (3, 1, 4, 0)
    )
    expected = [(1, 1, logp_eos)] * 2 + [(3, 2, logp_b + logp_unk + logp_eos)] * 2
    expected.append((400_001, 400_001, 200_000 * (logp_a + logp_b) + logp_eos))
    assert [row[1:4] for row in actual] == [pytest.approx(row) for row in expected]
    assert all(-math.inf < score < 0 for *_, score in actual) and actual[
        2
    ] == pytest.approx(actual[3])


def test_model_fitted_on_empty_corpus_has_no_known_tokens(spark):
    model = LanguageModel.fit(make_documents(spark, []))
    assert collect_sorted_rows(
        model.score(make_documents(spark, ["a"])), "n_known", "base_score"
    ) == [(0, 0.0)]
    assert model.score(make_documents(spark, [])).collect() == []


def test_base_scores_match_reference_sql_and_model_outperforms_baseline(
    spark, archives
):
    docs = read_corpus_table(archives["sample"], "documents")
    held_out = [assign_fold(doc_id, 5) == 1 for doc_id in docs["doc_id"].to_pylist()]
    folds = pa.table({"doc_id": docs["doc_id"], "held_out": held_out})
    expected = collect_sorted_rows(
        run_duckdb_query(lm_scoring.UNIGRAM_SCORES_SQL, documents=docs, folds=folds)
    )
    actual = collect_sorted_rows(
        lm_scoring.document_log_probabilities(spark, archives["sample"])
    )
    assert [row[:-1] for row in actual] == [
        pytest.approx(row, rel=1e-10) for row in expected
    ]
    assert (
        np.mean(
            [
                score > base_score
                for _, is_held_out, *_, base_score, score in actual
                if is_held_out
            ]
        )
        > 0.95
    )
