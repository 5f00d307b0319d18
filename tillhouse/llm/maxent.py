"""A maximum-entropy model with feature hashing, hierarchical softmax and distributed training.

Outcomes are the leaves of a tree of classes, each with up to ``WIDTH`` children, so a prediction
takes a few small softmaxes instead of one large one (Goodman, "Classes for Fast Maximum Entropy
Training", 2001). The number of classes grows with the number of outcomes. For each class, a
feature's hash selects a row of weights for that class's children.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm import arrays
from tillhouse.llm.batches import Columns, map_batches, slice_text_batches
from tillhouse.session import with_defaults

WIDTH = 32
# Number of outcomes that a two-level softmax can represent.
OUTCOMES = WIDTH * WIDTH
# Maps texts to feature hashes (a row per template, a column per example) and target outcomes.
ExampleExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_MINI_BATCH_SIZE = 4096
_PAIR_INDICES = np.arange(_MINI_BATCH_SIZE * WIDTH // 2).reshape(_MINI_BATCH_SIZE, -1)
_LEARNING_RATE = 1.0
_WEIGHT_LIMIT = 10.0
_CHUNK_ROWS = 1024
_UPDATE_SCHEMA = "chunk int, visits binary, change binary"
# Each task shuffles a model-sized update, which would otherwise stay on disk until GC runs.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class MaxEnt:
    """A model with ``buckets`` rows of ``weights`` per template; ``visits`` counts updates per row.

    Row ``c`` of ``priors`` holds the log probabilities of the children of class ``c``. With zero
    weights, the model predicts these priors. ``seats`` holds each outcome's flat index into
    ``priors``, and ``class_seats`` holds each class's flat index, or -1 for the root.
    """

    priors: np.ndarray
    seats: np.ndarray
    class_seats: np.ndarray
    buckets: int
    weights: np.ndarray
    visits: np.ndarray

    @classmethod
    def untrained(
        cls,
        masses: np.ndarray,
        templates: int,
        bucket_bits: int,
        kinds: np.ndarray | None = None,
    ) -> MaxEnt:
        """Create a model that predicts each outcome in proportion to its (positive) mass.

        Outcomes with the same label in ``kinds`` are grouped into a dedicated class, so they share
        the weights learned for that class.
        """
        class_tree = _build_huffman_classes(
            masses, np.zeros(len(masses)) if kinds is None else kinds
        )
        num_buckets = max(1 << bucket_bits, _CHUNK_ROWS)
        weights = np.zeros((templates * num_buckets, WIDTH), np.float32)
        return cls(
            *class_tree, num_buckets, weights, np.zeros(len(weights), np.float32)
        )

    def log10_probabilities(
        self, features: np.ndarray, outcomes: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each outcome given its column of ``features``."""
        log_probs = np.zeros(len(outcomes))
        for indices, _, _, exp_logits, normalizers, targets in self._softmaxes(
            features, outcomes
        ):
            log_probs[indices] += np.log10(exp_logits.ravel()[targets] / normalizers)
        return log_probs

    def learn(self, features: np.ndarray, outcomes: np.ndarray) -> None:
        """Run mini-batch SGD in place. Each row's learning rate decays with its visit count."""
        # An unpickled array has its own dtype object, which makes ``add.at`` much slower.
        visits = self.visits.view(np.float32)
        for (
            _,
            rows,
            gathered_weights,
            gradient,
            normalizers,
            targets,
        ) in self._softmaxes(features, outcomes):
            gradient /= normalizers[:, None]
            gradient.ravel()[targets] -= 1
            visits_before = visits.take(rows)
            np.add.at(visits, rows.ravel(), np.ones(rows.size, np.float32))
            visits_after = visits.take(rows)
            steps = -1 / (
                np.sqrt(visits_after) / _LEARNING_RATE + (visits_after - visits_before)
            )
            last_indices = arrays.last_occurrence_indices(
                rows & (self.buckets - 1), self.buckets
            )
            is_duplicate = last_indices != np.arange(
                len(gradient), dtype=last_indices.dtype
            )
            for template, weights in enumerate(gathered_weights):
                # Accumulate a row's deltas, in order, in its last copy, which is written back.
                delta = gradient * steps[template, :, None]
                (duplicate_indices,) = is_duplicate[template].nonzero()
                scatter_indices = _PAIR_INDICES.take(
                    last_indices[template].take(duplicate_indices), axis=0
                ).ravel()
                np.add.at(
                    _as_complex_pairs(weights),
                    scatter_indices,
                    _as_complex_pairs(delta.take(duplicate_indices, axis=0)),
                )
                weights += delta
                arrays.put_rows(self.weights, rows[template], weights)

    def trained_on(
        self, texts_df: DataFrame, extract_examples: ExampleExtractor
    ) -> MaxEnt:
        """Return a new model after one distributed update over the ``text`` column.

        Each task trains a local replica on its partition. The weight deltas are shuffled in chunks
        of rows and averaged, weighted by visit count, so the driver collects at most one
        model-sized update.
        """
        broadcast_model = texts_df.sparkSession.sparkContext.broadcast(self)
        updates_df = map_batches(
            texts_df,
            _UPDATE_SCHEMA,
            lambda batches: _train_local_model(
                broadcast_model.value, batches, extract_examples
            ),
        )
        partitioned_df = updates_df.repartition("chunk").sortWithinPartitions("chunk")
        with with_defaults(texts_df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            averaged_updates = map_batches(
                partitioned_df, _UPDATE_SCHEMA, _average_updates
            ).toArrow()
        broadcast_model.destroy()
        model = self.copy()
        for chunk, visits, delta in _unpack_updates(averaged_updates.to_batches()):
            rows = slice(chunk * _CHUNK_ROWS, (chunk + 1) * _CHUNK_ROWS)
            model.visits[rows] += visits
            model.weights[rows] += delta
        model.weights.clip(-_WEIGHT_LIMIT, _WEIGHT_LIMIT, out=model.weights)
        return model

    def copy(self) -> MaxEnt:
        """Return a copy that can be trained without mutating this model."""
        return replace(
            self, weights=arrays.aligned_copy(self.weights), visits=self.visits.copy()
        )

    def _softmaxes(self, features: np.ndarray, outcomes: np.ndarray) -> Iterator[tuple]:
        """For each mini-batch and tree level, from leaf to root, yield the example indices, weight
        row indices, gathered weights, exponentiated logits, normalizers and flat target indices.
        """
        template_offsets = np.arange(len(features))[:, None] * self.buckets
        ones = np.ones(WIDTH, np.float32)
        buffer = np.empty((len(features), _MINI_BATCH_SIZE, WIDTH), np.float32)
        for start in range(0, len(outcomes), _MINI_BATCH_SIZE):
            indices = np.arange(start, min(start + _MINI_BATCH_SIZE, len(outcomes)))
            positions = self.seats[outcomes[indices]]
            while len(indices := indices[positions >= 0]):
                class_ids, child_indices = np.divmod(positions[positions >= 0], WIDTH)
                hashes = features.take(indices, axis=1).astype(np.int64)
                rows = template_offsets + ((hashes + class_ids) & (self.buckets - 1))
                scores = self.priors.take(class_ids, axis=0)
                gathered_weights = buffer[:, : len(indices)]
                for template_rows, weights in zip(rows, gathered_weights, strict=True):
                    scores += self.weights.take(
                        template_rows, axis=0, out=weights, mode="clip"
                    )
                np.exp(scores, out=scores)
                yield indices, rows, gathered_weights, scores, scores @ ones, np.arange(
                    len(indices)
                ) * WIDTH + child_indices
                positions = self.class_seats[class_ids]


def _as_complex_pairs(rows: np.ndarray) -> np.ndarray:
    """View pairs of floats as complex numbers, which halves the cost of a scatter-add."""
    return rows.view(np.complex64).ravel()


def _build_huffman_classes(
    masses: np.ndarray, kinds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a Huffman tree's priors and node positions; likelier outcomes take fewer softmaxes."""
    positions = np.full(2 * len(masses), -1)
    priors = []

    def build_subtree(heap: list[tuple[float, int]]) -> tuple[float, int]:
        heapq.heapify(heap)
        while len(heap) > 1:
            num_children = (len(heap) - 2) % (WIDTH - 1) + 2
            child_masses, children = zip(
                *(heapq.heappop(heap) for _ in range(num_children)), strict=True
            )
            positions[list(children)] = len(priors) * WIDTH + np.arange(num_children)
            heapq.heappush(heap, (sum(child_masses), len(masses) + len(priors)))
            priors.append(np.full(WIDTH, -np.inf, np.float32))
            priors[-1][:num_children] = np.log(
                np.divide(child_masses, sum(child_masses))
            )
        return heap[0]

    order = np.argsort(kinds, kind="stable")
    groups = np.split(order, arrays.run_starts(kinds[order])[1:])
    heaps = (
        list(zip(masses[group].tolist(), group.tolist(), strict=True))
        for group in groups
    )
    build_subtree([build_subtree(heap) for heap in heaps])
    outcome_positions, class_positions = np.split(
        positions[: len(masses) + len(priors)], [len(masses)]
    )
    return (
        np.array(priors, np.float32).reshape(-1, WIDTH),
        outcome_positions,
        class_positions,
    )


def _train_local_model(
    initial_model: MaxEnt,
    batches: Iterator[pa.RecordBatch],
    extract_examples: ExampleExtractor,
) -> Iterator[Columns]:
    model = initial_model.copy()
    for batch in slice_text_batches(batches):
        model.learn(*extract_examples(batch["text"]))
    visits = (model.visits - initial_model.visits).reshape(-1, _CHUNK_ROWS)
    for chunk in np.flatnonzero(visits.any(axis=1)):
        rows = slice(chunk * _CHUNK_ROWS, (chunk + 1) * _CHUNK_ROWS)
        delta = model.weights[rows] - initial_model.weights[rows]
        yield _pack_updates(
            np.array([chunk]), visits[chunk, None], delta.reshape(1, -1)
        )


def _average_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for chunk, updates in groupby(
        _unpack_updates(batches), key=lambda update: update[0]
    ):
        num_replicas = 0
        total_visits = np.zeros(_CHUNK_ROWS)
        weighted_sum = np.zeros((_CHUNK_ROWS, WIDTH))
        for _, visits, delta in updates:
            num_replicas += 1
            total_visits += visits
            weighted_sum += visits[:, None] * delta
        mean_delta = weighted_sum / np.maximum(total_visits, 1)[:, None]
        yield _pack_updates(
            np.array([chunk]),
            total_visits[None] / num_replicas,
            mean_delta.reshape(1, -1),
        )


def _pack_updates(
    chunks: np.ndarray, visits: np.ndarray, deltas: np.ndarray
) -> Columns:
    return {
        "chunk": chunks,
        "visits": arrays.pack_rows(visits.astype(np.float32)),
        "change": arrays.pack_rows(deltas.astype(np.float16)),
    }


def _unpack_updates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        visits = arrays.unpack_rows(batch["visits"], np.float32, _CHUNK_ROWS)
        deltas = arrays.unpack_rows(batch["change"], np.float16, _CHUNK_ROWS * WIDTH)
        deltas = deltas.reshape(-1, _CHUNK_ROWS, WIDTH)
        yield from zip(batch["chunk"].to_pylist(), visits, deltas, strict=True)
