"""Tests for the random-projection forest against brute-force nearest-neighbour search."""

import math
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import read_corpus_table, with_colliding_columns
from tests.support import collect_sorted_rows
from tillhouse.llm.neighbours import ForestIndex, nearest_embeddings
from tillhouse.llm.projection_forest import Forest


def make_embeddings(spark, vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    vectors = pa.array(vectors, pa.list_(pa.float32()))
    return spark.createDataFrame(pa.table({"vec_id": ids, "embedding": vectors}))


def compute_recall(neighbours_df, vectors):
    """Validate the ranking and scores, then return mean recall@20."""
    vectors = np.array(vectors, np.float32).astype(float)
    recalls = []
    for query_id, rows in groupby(
        collect_sorted_rows(neighbours_df), lambda row: row[0]
    ):
        _, ranks, ids, scores = zip(*rows)
        exact_scores = vectors @ vectors[query_id]
        exact_scores[query_id] = -np.inf
        assert ranks == tuple(range(1, 21)) and scores == pytest.approx(
            exact_scores[list(ids)], rel=1e-12
        )
        assert list(scores) == sorted(scores, reverse=True)
        recalls.append(
            len(set(ids) & set(np.argsort(-exact_scores, kind="stable")[:20])) / 20
        )
    assert len(recalls) == math.ceil(len(vectors) / 20)
    return np.mean(recalls)


@pytest.mark.parametrize(
    "shape", ["uniform", "uneven lengths", "one hot spot", "many copies"]
)
def test_recall_meets_threshold_across_shards_and_blocks(spark, shape):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 32))
    if shape == "uneven lengths":
        vectors *= rng.lognormal(size=(6000, 1))
    elif shape != "uniform":
        vectors[::3] = vectors[0] + (shape == "one hot spot") * 1e-3 * vectors[::3]
    df = make_embeddings(spark, vectors.tolist())
    neighbours_df = ForestIndex.build(df, shard_size=2500).search(
        df.filter("vec_id % 20 = 0"), 200
    )
    assert compute_recall(neighbours_df, vectors) >= 0.93


def test_clustered_vectors_require_few_leaf_probes():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(200, 32)).repeat(80, axis=0) + 0.2 * rng.normal(
        size=(16_000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = Forest.grow(np.arange(16_000), vectors, 8, 64, rng).calibrated(
        20, 0.96, rng
    )
    assert forest.steps * 8 * 64 <= 0.1 * 16_000


def test_queries_on_clustered_data_are_routed_to_few_cells(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(300, 16))[rng.integers(300, size=15_000)]
    vectors += 0.1 * rng.normal(size=vectors.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[1::3] = vectors[0]
    df = make_embeddings(spark, vectors.tolist())
    index = ForestIndex.build(df, shard_size=250, routing_sample=5000)
    assert 4 * index.router.value.steps < 0.25 * 15_000 / 250
    assert (
        compute_recall(index.search(df.filter("vec_id % 20 = 0"), 100), vectors) >= 0.93
    )


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    invalid = [None, [], [0, 0], [1, None], [math.nan, 1], [math.inf, 1], [9, 9]]
    valid = {0: [1, 0], 5: [2, 7], 4: [2, -7], 6: [3], 7: [-1, 0, 4]}
    ids = [*range(10, 16), None, *valid, 5, 0]
    df = with_colliding_columns(
        make_embeddings(spark, [*invalid, *valid.values(), valid[5], valid[0]], ids)
    )
    neighbours_df = ForestIndex.build(df, shard_size=2).search(
        df.filter("vec_id % 10 = 0")
    )
    assert collect_sorted_rows(neighbours_df) == [
        (0, 1, 6, 3.0),
        (0, 2, 4, 2.0),
        (0, 3, 5, 2.0),
        (0, 4, 7, -1.0),
    ]


@pytest.mark.parametrize("same_vector", [True, False], ids=["one row", "many vectors"])
def test_skewed_id_does_not_create_oversized_shards(spark, same_vector):
    vectors = np.random.default_rng(0).normal(size=(1500, 8))
    if same_vector:
        vectors[1000:] = vectors[1000]
    df = make_embeddings(spark, vectors.tolist(), [*range(1000), *[1000] * 500])
    index = ForestIndex.build(df, shard_size=100, routing_sample=0)
    shard_sizes = [
        len(Forest.from_bytes(forest).ids)
        for (forest,) in collect_sorted_rows(index.forests, "forest")
    ]
    assert sum(shard_sizes) == (1001 if same_vector else 1500)
    assert (
        len(shard_sizes) == math.ceil(sum(shard_sizes) / 100) and max(shard_sizes) < 140
    )


@pytest.mark.parametrize(
    "vectors", [[], [[1.0] * 50_000]], ids=["empty", "one long vector"]
)
def test_search_without_candidates_returns_no_rows(spark, vectors):
    df = make_embeddings(spark, vectors)
    assert ForestIndex.build(df).search(df).collect() == []


def test_corpus_recall_meets_threshold(spark, archives):
    vectors = read_corpus_table(archives["large"], "embeddings").sort_by("vec_id")[
        "embedding"
    ]
    assert (
        compute_recall(
            nearest_embeddings(spark, archives["large"]), vectors.to_pylist()
        )
        >= 0.93
    )
