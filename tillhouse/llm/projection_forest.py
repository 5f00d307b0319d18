"""An in-memory forest of random-projection trees for maximum inner product search.

Vectors are augmented with a coordinate that equalises their norms, so that the largest inner product
is also the smallest distance (Bachrach et al., RecSys 2014). Every split is at the median, so a tree
can be stored as two arrays: node ``n`` has children ``2n`` and ``2n + 1``, and the root is 1.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice, pairwise

import numpy as np

from tillhouse.llm import arrays

_CALIBRATION_QUERIES = 128
_NO_LEAF = -1


@dataclass(frozen=True)
class Forest:
    """Index of deduplicated vectors: row ``r`` maps to ``ids[id_bounds[r]:id_bounds[r + 1]]``.

    ``rows[t]`` lists the row indices of tree ``t`` in leaf order. A search runs for ``steps``
    steps, each of which visits as many leaves as there are trees.
    """

    vectors: np.ndarray
    ids: np.ndarray
    id_bounds: np.ndarray
    planes: np.ndarray
    cuts: np.ndarray
    rows: np.ndarray
    longest: float
    steps: int = 1

    @classmethod
    def grow(
        cls,
        ids: np.ndarray,
        vectors: np.ndarray,
        trees: int,
        leaf_size: int,
        rng: np.random.Generator,
    ) -> Forest:
        """Build a forest over all vectors. The result does not depend on input order."""
        id_order = np.argsort(ids, kind="stable")
        ids, vectors = ids[id_order], vectors[id_order]
        row_idx = arrays.pack_rows(vectors).dictionary_encode().indices.to_numpy()
        row_order = np.argsort(row_idx, kind="stable")
        id_bounds = arrays.sizes_to_offsets(np.bincount(row_idx))
        unique_vectors = vectors[row_order[id_bounds[:-1]]]
        max_norm = np.linalg.norm(unique_vectors, axis=1).max()
        points = _augment_vectors(unique_vectors, max_norm)
        depth = ((len(points) - 1) // leaf_size).bit_length()
        built_trees = [_build_tree(points, depth, rng) for _ in range(trees)]
        planes, thresholds, rows = map(np.stack, zip(*built_trees, strict=True))
        return cls(
            unique_vectors,
            ids[row_order],
            id_bounds,
            planes,
            thresholds,
            rows,
            max_norm,
        )

    def calibrated(self, k: int, recall: float, rng: np.random.Generator) -> Forest:
        """Return a copy with ``steps`` tuned to reach ``recall`` at ``k`` on sampled index vectors."""
        vector_count = len(self.vectors)
        tree_count = len(self.rows)
        sample_idx = rng.permutation(vector_count)[:_CALIBRATION_QUERIES]
        scores = self.vectors[sample_idx] @ self.vectors.T
        scores[np.arange(len(sample_idx)), sample_idx] = -np.inf
        effective_k = min(k, vector_count - 1)
        true_neighbours = np.argpartition(-scores, effective_k, axis=1)[:, :effective_k]
        leaf_by_position = arrays.sizes_to_row_indices(
            np.diff(self._leaf_bounds)
        ).reshape(tree_count, vector_count)
        neighbour_leaves = np.take_along_axis(
            leaf_by_position, np.argsort(self.rows), axis=1
        )[:, true_neighbours]
        query_idx = np.arange(len(sample_idx))[:, None]
        visited = np.zeros((len(sample_idx), self.cuts.size + 1), bool)
        steps = 0
        for leaves in self._visits(self.vectors[sample_idx]):
            steps += 1
            visited[query_idx, leaves] = True
            if (
                visited[query_idx, neighbour_leaves].any(axis=0).sum()
                >= recall * true_neighbours.size
            ):
                break
        return replace(self, steps=steps)

    def leaves_holding(self, vectors: np.ndarray) -> np.ndarray:
        """Return one row per vector, indexed or not, with its assigned leaf in each tree."""
        tree_count, leaf_count = self.cuts.shape
        points = _augment_vectors(vectors, self.longest)
        tree = np.arange(tree_count)
        node = np.ones((len(points), tree_count), np.int64)
        for _ in range(leaf_count.bit_length() - 1):
            projections = np.einsum("nd,ntd->nt", points, self.planes[tree, node])
            node = 2 * node + (projections > self.cuts[tree, node])
        return tree * leaf_count + node - leaf_count

    def leaves_to_search(self, queries: np.ndarray) -> np.ndarray:
        """Return one row per query with the leaves to visit, padded with negative values."""
        return np.hstack(list(islice(self._visits(queries), int(self.steps))))

    def nearest(
        self, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's approximate top ``k`` as arrays of query index, id and exact score."""
        query_idx, row_idx = self._rerank(queries, self.leaves_to_search(queries), k)
        # Unlike a matrix product, this scores a pair identically at any position in the batch.
        scores = (queries[query_idx] * self.vectors[row_idx]).sum(axis=1)
        id_counts = np.minimum(np.diff(self.id_bounds)[row_idx], k)
        ids = self.ids[arrays.concat_ranges(self.id_bounds[row_idx], id_counts)]
        return _select_top_k(
            np.repeat(query_idx, id_counts), ids, np.repeat(scores, id_counts), k
        )

    def to_bytes(self) -> bytes:
        """Serialise the forest for storage in a binary column."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> Forest:
        """Deserialise a forest written by ``to_bytes``."""
        return cls(**np.load(io.BytesIO(content)))

    @property
    def _leaf_bounds(self) -> np.ndarray:
        """The offsets of all trees' leaves in the flattened ``rows``."""
        return np.arange(self.cuts.size + 1) * len(self.vectors) // self.cuts.shape[1]

    def _visits(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the leaves that each query visits at each step of a best-first search.

        A query has one priority queue for all trees: a row of ``costs``, ``trees`` and ``nodes``.
        A step pops the lowest-cost subtrees, descends each on the query's side and enqueues the
        siblings. The cost is the sum of squared margins crossed, which approximates squared distance.
        """
        tree_count, leaf_count = self.cuts.shape
        unit_queries = _normalise_rows(queries).astype(np.float32)
        costs = np.zeros((len(queries), tree_count), np.float32)
        trees = np.broadcast_to(np.arange(tree_count), costs.shape)
        nodes = np.ones(costs.shape, np.int64)
        while max_queue_size := np.isfinite(costs).sum(axis=1).max():
            cost_order = np.argsort(costs, axis=1, kind="stable")[:, :max_queue_size]
            queue = [
                np.take_along_axis(field, cost_order, axis=1)
                for field in (costs, trees, nodes)
            ]
            cost, tree, node = (field[:, :tree_count] for field in queue)
            pending = [[field[:, tree_count:] for field in queue]]
            while (is_internal := node < leaf_count).any():
                split = node % leaf_count
                projections = np.einsum(
                    "qd,qtd->qt", unit_queries, self.planes[tree, split, :-1]
                )
                margin = projections - self.cuts[tree, split]
                node = np.where(is_internal, 2 * node + (margin > 0), node)
                pending.append(
                    [np.where(is_internal, cost + margin**2, np.inf), tree, node ^ 1]
                )
            yield np.where(
                np.isfinite(cost), tree * leaf_count + node - leaf_count, _NO_LEAF
            )
            costs, trees, nodes = map(np.hstack, zip(*pending, strict=True))

    def _rerank(
        self, queries: np.ndarray, leaves: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows in each query's leaves, scoring one batch of queries per leaf."""
        leaf_order = np.argsort(leaves, axis=None)
        query_offsets = np.searchsorted(
            leaves.ravel()[leaf_order], np.arange(self.cuts.size + 1)
        )
        queries_by_leaf = np.split(leaf_order // leaves.shape[1], query_offsets)[1:-1]
        rows_by_leaf = np.split(self.rows.ravel(), self._leaf_bounds[1:-1])
        min_scores = np.full(len(queries), -np.inf)
        candidates = []
        for start, stop in pairwise(range(0, self.cuts.size + 1, self.cuts.shape[1])):
            for leaf_queries, leaf_rows in zip(
                queries_by_leaf[start:stop], rows_by_leaf[start:stop], strict=True
            ):
                leaf_scores = queries[leaf_queries] @ self.vectors[leaf_rows].T
                query_idx, row_idx = np.nonzero(
                    leaf_scores >= min_scores[leaf_queries, None]
                )
                candidates.append(
                    (
                        leaf_queries[query_idx],
                        leaf_rows[row_idx],
                        leaf_scores[query_idx, row_idx],
                    )
                )
            query_idx, row_idx, scores = map(
                np.concatenate, zip(*candidates, strict=True)
            )
            unique_idx = np.unique(
                query_idx * len(self.vectors) + row_idx, return_index=True
            )[1]
            query_idx, row_idx, scores = _select_top_k(
                query_idx[unique_idx], row_idx[unique_idx], scores[unique_idx], k
            )
            is_kth = _rank_within_query(query_idx) == k - 1
            min_scores[query_idx[is_kth]] = scores[is_kth]
            candidates = [(query_idx, row_idx, scores)]
        return query_idx, row_idx


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.maximum(norms, np.finfo(vectors.dtype).tiny)


def _augment_vectors(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    extra_coordinate = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
    return np.column_stack([scaled, extra_coordinate]).astype(np.float32)


def _build_tree(
    points: np.ndarray, depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a tree level by level, splitting each node along the line through two of its points."""
    planes = np.zeros((1 << depth, points.shape[1]), np.float32)
    thresholds = np.zeros(1 << depth, np.float32)
    rows = np.arange(len(points), dtype=np.int32)
    for level in range(depth):
        node_count = 1 << level
        child_offsets = np.arange(2 * node_count + 1) * len(points) // (2 * node_count)
        starts = child_offsets[:-1:2]
        midpoints = child_offsets[1::2]
        sizes = np.diff(child_offsets[::2])
        first_idx = rng.integers(sizes)
        second_idx = (first_idx + rng.integers(1, sizes)) % sizes
        directions = _normalise_rows(
            points[rows[starts + first_idx]] - points[rows[starts + second_idx]]
        )
        node = arrays.sizes_to_row_indices(sizes)
        projections = np.einsum("nd,nd->n", points[rows], directions[node])
        order = np.lexsort((projections, node))
        rows = rows[order]
        projections = projections[order]
        planes[node_count : 2 * node_count] = directions
        thresholds[node_count : 2 * node_count] = (
            projections[midpoints - 1] + projections[midpoints]
        ) / 2
    return planes, thresholds, rows


def _select_top_k(
    query_idx: np.ndarray, candidates: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top ``k`` by descending score; ties go to the smaller candidate."""
    order = np.lexsort((candidates, -scores, query_idx))
    order = order[_rank_within_query(query_idx[order]) < k]
    return query_idx[order], candidates[order], scores[order]


def _rank_within_query(sorted_query_idx: np.ndarray) -> np.ndarray:
    return arrays.concat_ranges(0, np.bincount(sorted_query_idx))
