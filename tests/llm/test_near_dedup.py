"""Tests for near-duplicate components against a brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests import brute_force
from tests.llm.support import (
    read_corpus_table,
    make_documents,
    split_lowercase_words,
    with_colliding_columns,
    random_words,
)
from tests.support import measured_work, collect_sorted_rows
from tillhouse.llm import arrays, near_dedup
from tillhouse.llm.odd_sketches import Sketcher, hamming_distances


def brute_force_dedup(texts_by_id):
    """Return the expected component rows using exact pairwise Jaccard similarity."""
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in texts_by_id.items():
        words = split_lowercase_words(text)
        shingle_sets[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    roots = brute_force.connected_components(
        [
            (a, b)
            for (a, b), n in overlaps.items()
            if 4 * n >= 3 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
        ]
    )
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            roots.get(doc_id, doc_id),
            roots.get(doc_id, doc_id) == doc_id,
        )
        for doc_id in shingle_sets
    ]


def apply_random_edits(rng, words, n_edits):
    edited = list(words)
    for position in rng.sample(range(len(edited)), n_edits):
        edited[position] = f"edit{rng.random()}"
    return " ".join(edited)


def numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


@pytest.mark.parametrize("similarity", [0.75, 0.9, 0.98])
def test_odd_sketches_estimate_high_similarities_accurately(similarity):
    sketcher = Sketcher()
    n_exclusive = round(200 * (1 - similarity))
    unions = arrays.splitmix64(np.arange(300 * 400)).reshape(300, 400)
    offsets = np.arange(301) * (400 - n_exclusive)
    paired_sets = (unions[:, n_exclusive:], unions[:, :-n_exclusive])
    signatures = [sketcher.min_hashes(sets.ravel(), offsets) for sets in paired_sets]
    distances = hamming_distances(*map(sketcher.odd_sketches, signatures))
    errors = (
        np.array([sketcher.estimated_similarity(distance) for distance in distances])
        - similarity
    )
    assert abs(errors.mean()) < 0.005 and errors.std() < 0.06 * (1 - similarity) ** 0.5
    assert distances.max() <= sketcher.most_odd_bits
    assert np.equal(*map(sketcher.band_keys, signatures)).any(axis=1).all()


@pytest.mark.parametrize("block_documents", [near_dedup.BLOCK_DOCUMENTS, 12, 2])
def test_components_match_brute_force_for_any_block_size(spark, block_documents):
    rng = random.Random(0)
    originals = [random_words(rng, 100) for _ in range(3)]
    passage = " ".join(random_words(rng, 60))
    texts = [
        apply_random_edits(rng, rng.choice(originals), rng.randint(1, 4))
        for _ in range(150)
    ]
    texts += [
        f"{passage} {' '.join(random_words(rng, rng.randint(6, 30)))}"
        for _ in range(60)
    ]
    texts += [numbered_words(start, start + 104) for start in range(0, 300, 12)]
    rng.shuffle(texts)
    expected = brute_force_dedup(dict(enumerate(texts + texts[:20])))
    docs = make_documents(spark, texts + texts[:20])
    assert (
        collect_sorted_rows(
            near_dedup.near_duplicate_components(docs, None, block_documents)
        )
        == expected
    )
    assert 20 < sum(is_kept for *_, is_kept in expected) < 200


def test_shuffle_scales_linearly_for_large_near_duplicate_cluster(spark):
    rng, shuffle_counts = random.Random(0), []
    original = random_words(rng, 200)
    for size in (500, 2000):
        docs = make_documents(
            spark, [apply_random_edits(rng, original, 1) for _ in range(size)]
        )
        with measured_work(spark) as metrics:
            assert collect_sorted_rows(
                near_dedup.drop_near_duplicates(docs, None, 100), "doc_id"
            ) == [(0,)]
        shuffle_counts.append(metrics["shuffled"])
    assert shuffle_counts[1] < 5 * shuffle_counts[0]


@pytest.mark.parametrize("own_words", [20, 40])
def test_shuffle_scales_linearly_for_documents_with_shared_passage(spark, own_words):
    passage = numbered_words(0, 84)
    shuffle_counts = []
    for size in (500, 2000):
        starts = range(100, 100 + size * own_words, own_words)
        texts = [
            f"{passage} {numbered_words(start, start + own_words)}" for start in starts
        ]
        docs = make_documents(
            spark, [*texts, *(f"{text} too" for text in texts[::10]), passage]
        )
        with measured_work(spark) as metrics:
            deduped_count = near_dedup.drop_near_duplicates(docs, None, 10).count()
        # With 20 unique words each, the texts are near-duplicates of the passage but not of each other.
        assert deduped_count == (1 if own_words == 20 else size + 1)
        shuffle_counts.append(metrics["shuffled"])
    assert shuffle_counts[1] < 5 * shuffle_counts[0]


def test_handles_edge_case_rows(spark, either_join):
    long_text = numbered_words(1000, 201_000)
    cases = [
        (None, "one two", 1, None),
        (0, None, 0, 0),
        (1, " \n", 0, 1),
        (2, " \n", 0, 2),
        (3, "One\ttwo", 1, 3),
        (4, "one two ", 1, 3),
        (4, "one two ", 1, 3),
        (5, "É", 1, 5),
        (6, "é", 1, 6),
        (7, numbered_words(0, 8), 4, 7),
        (8, numbered_words(0, 7), 3, 7),
        (9, numbered_words(100, 204), 100, 9),
        (10, numbered_words(100, 178), 74, 10),
        (11, long_text, 199_996, 11),
        (12, f"{numbered_words(300, 900)} {long_text}", 200_596, 11),
    ]
    ids, texts, *_ = zip(*cases)
    docs = with_colliding_columns(make_documents(spark, texts, ids))
    expected = [
        (doc_id, n_shingles, root, doc_id == root)
        for doc_id, _, n_shingles, root in cases
    ]
    assert collect_sorted_rows(near_dedup.near_duplicate_components(docs)) == expected


def test_duplicate_rows_are_compared_once(spark):
    docs = make_documents(
        spark,
        [numbered_words(0, 50)] * 3000 + [numbered_words(0, 51)],
        [7] * 3000 + [9],
    )
    with measured_work(spark) as metrics:
        actual = collect_sorted_rows(near_dedup.drop_near_duplicates(docs), "doc_id")
    # Repartitioning the test input shuffles it once for each of the three reads.
    assert actual == [(7,)] * 3000 and metrics["shuffled"] < 4 * 3000


def test_shuffle_scales_linearly_for_many_texts_with_same_id(spark):
    shuffle_counts = []
    for size in (100, 400):
        texts = [
            numbered_words(100 * n, 100 * n + length)
            for length in (50, 51)
            for n in range(size)
        ]
        docs = make_documents(
            spark, [*texts, "unlike the rest"], [5] * size + [*range(size + 1)]
        )
        with measured_work(spark) as metrics:
            assert collect_sorted_rows(
                near_dedup.drop_near_duplicates(docs), "doc_id"
            ) == [(0,), (size,)]
        shuffle_counts.append(metrics["shuffled"])
    assert shuffle_counts[1] < 5 * shuffle_counts[0]


def test_empty_input_has_no_components(spark):
    assert (
        near_dedup.near_duplicate_components(make_documents(spark, [])).collect() == []
    )


def test_corpus_components_match_brute_force(spark, archives):
    texts_by_id = dict(
        collect_sorted_rows(
            read_corpus_table(archives["sample"], "documents"), "doc_id", "text"
        )
    )
    components_df = near_dedup.near_duplicate_documents(spark, archives["sample"])
    assert collect_sorted_rows(components_df) == brute_force_dedup(texts_by_id)
