"""Block-partitioned sparse matrix products for item affinities and recommendation candidates.

Both products generate far more pairs than they keep, so pairs are never shuffled. Spark shuffles
adjacency lists (``members``) instead: a product's buyers, a customer's products, or the products
that share a neighbour. Each task holds one block of the build side in memory, streams one partition
of the other side, and generates, aggregates and filters their pairs in bounded chunks. Products are
identified by their popularity rank, ``place``.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from tillhouse.operators.frames import union_all
from tillhouse.session import materialize_as_table

# Affinities are fixed-point integers in this unit, so summation order cannot change a ranking.
AFFINITY_UNIT = 1e-9

# Subtract this many purchases and standard deviations from a pair's excess co-purchase count.
_DISCOUNT, _DEVIATIONS = 0.75, 2.0
# Links scoring below this fraction of a customer's floor are only summed for viable candidates.
_WEAK_LINK_THRESHOLD = 0.25
_ROUNDING_MARGIN = 1e-9
_BLOCK_MEMBERS = 1 << 23
_MEMBERS_PER_LANE = 1 << 13
_PIECE = 1 << 17
_LOW_32_MASK = (1 << 32) - 1

_Batches = Iterator[pa.RecordBatch]

# Pickle by value so the kernels can run on executors where this library is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def build_neighbour_lists(products: DataFrame) -> DataFrame:
    """Return, per ``place``, the products it is a neighbour of (``members``) and ``affinities``.

    ``products`` must have each product's ``place``, ``share``, co-purchase count (``pairs``) and
    integer buyer IDs (``members``). A ``place`` may span several output rows.
    """
    products = materialize_as_table(products)
    schema = "place int, share double, members array<int>, affinities array<int>"
    return _block_nested_loop_join(
        products, "place", products, _compute_affinities, schema
    )


def generate_candidates(
    customers: DataFrame, neighbour_lists: DataFrame, count: int
) -> DataFrame:
    """Return the total ``affinity`` of each neighbour that may be in a customer's top ``count``.

    ``customers`` must have each customer's product count (``products``), those products' ranks
    (``members``), and the lowest share among the customer's bestseller candidates (``floor``).
    """
    customers = materialize_as_table(customers)
    schema = (
        f"customer_id {dict(customers.dtypes)['customer_id']}, place int, affinity long"
    )
    return _block_nested_loop_join(
        customers,
        "customer_id",
        neighbour_lists,
        partial(_select_block_candidates, count),
        schema,
    )


def _block_nested_loop_join(
    held: DataFrame,
    key: str,
    streamed: DataFrame,
    kernel: Callable[[pa.RecordBatch, _Batches], _Batches],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each pair of a ``held`` (build-side) block and a ``streamed`` partition.

    Every pair of rows is processed in exactly one task. Streamed rows arrive sorted by ``place``.
    """
    num_members = held.agg(F.sum(F.size("members"))).first()[0] or 1
    num_blocks = math.ceil(num_members / _BLOCK_MEMBERS)
    parallelism = held.sparkSession.sparkContext.defaultParallelism
    num_streams = max(
        min(math.ceil(num_members / _MEMBERS_PER_LANE), 2 * parallelism), num_blocks
    )

    def bucket_and_replicate(
        rows: DataFrame, hash_col: str, num_buckets: int, num_replicas: int
    ) -> DataFrame:
        rows = rows.withColumn(
            "_own", pmod(xxhash64(hash_col), lit(num_buckets)).cast("int")
        )
        return rows.withColumn(
            "_copy", explode(sequence(lit(0), lit(num_replicas - 1)))
        )

    def process_partition(batches: _Batches) -> _Batches:
        block = []
        for batch in batches:
            block.append(batch[: batch["_turn"].null_count])
            if len(remainder := batch[len(block[-1]) :]):
                yield from kernel(
                    pa.concat_batches(block),
                    _rebatch_by_place(chain([remainder], batches)),
                )

    bucket, replica = col("_own"), col("_copy")
    sides = [
        bucket_and_replicate(held, key, num_blocks, num_streams).withColumn(
            "_task", bucket * num_streams + replica
        ),
        bucket_and_replicate(streamed, "place", num_streams, num_blocks).withColumns(
            {"_task": replica * num_streams + bucket, "_turn": col("place")}
        ),
    ]
    grid = (
        union_all(sides)
        .drop("_own", "_copy")
        .repartitionById(num_blocks * num_streams, "_task")
    )
    return grid.sortWithinPartitions("_turn").mapInArrow(process_partition, schema)


def _compute_affinities(held: pa.RecordBatch, streamed: _Batches) -> _Batches:
    inverted_index = _build_inverted_index(held)
    source_ranks = held["place"].to_numpy()
    pair_counts = held["pairs"].to_numpy()
    for batch in streamed:
        ranks = batch["place"].to_numpy()
        shares = batch["share"].to_numpy()
        rows, buyers = _explode_members(batch)
        for _, _, pairs in _join_on_member(inverted_index, rows, buyers, len(held)):
            pairs, observed = np.unique(pairs, return_counts=True)
            row, source = pairs >> 32, pairs & _LOW_32_MASK
            expected = pair_counts[source] * shares[row]
            excess = observed - expected - _DEVIATIONS * np.sqrt(expected) - _DISCOUNT
            significant = np.flatnonzero(
                (excess > 0) & (source_ranks[source] != ranks[row])
            )
            row = row[significant]
            source = source[significant]
            starts = _run_starts(row)
            offsets = np.append(starts, len(row)).astype(np.int32)
            affinities = np.ceil(
                excess[significant] / pair_counts[source] / AFFINITY_UNIT
            ).astype(np.int32)
            yield pa.record_batch(
                {
                    "place": ranks[row[starts]],
                    "share": shares[row[starts]],
                    "members": pa.ListArray.from_arrays(offsets, source_ranks[source]),
                    "affinities": pa.ListArray.from_arrays(offsets, affinities),
                }
            )


def _select_block_candidates(
    count: int, held: pa.RecordBatch, streamed: _Batches
) -> _Batches:
    held = held.sort_by("floor")
    chunks, remaining_capacity = [], _PIECE
    for chunk in _score_above_threshold(held, streamed):
        chunks.append(chunk)
        if (remaining_capacity := remaining_capacity - len(chunk[0])) < 0:
            chunks = [_select_top_k(chunks, count)]
            remaining_capacity = max(len(chunks[0][0]), _PIECE)
    if chunks:
        buyer, _, rank, affinity = _select_top_k(chunks, count)
        columns = {"customer_id": held["customer_id"].take(buyer), "place": rank}
        yield from pa.table(columns | {"affinity": affinity}).to_batches(_PIECE)


def _score_above_threshold(
    held: pa.RecordBatch, streamed: _Batches
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield customer row index, score, rank and affinity for unowned products reaching ``floor``.

    The first pass skips weak links, of which popular products have thousands, and computes an upper
    bound on each score. Candidates whose bound reaches the floor are then rescored with all links.
    """
    floors = held["floor"].to_numpy()
    product_counts = held["products"].to_numpy()
    owned_ranks = held["members"].flatten().to_numpy()
    sizes = held["members"].value_lengths().to_numpy()
    inverted_index = _build_inverted_index(held)
    offsets = _offsets(sizes)
    weak_thresholds = floors * _WEAK_LINK_THRESHOLD
    min_scores = product_counts * floors * (1 - _ROUNDING_MARGIN)
    for batch in streamed:
        ranks = batch["place"].to_numpy()
        shares = batch["share"].to_numpy()
        affinities = batch["affinities"].flatten().to_numpy().astype(np.int64)
        rows, source_ranks = _explode_members(batch)
        rows = ranks.searchsorted(ranks)[rows]
        row_limit = weak_thresholds.searchsorted(
            affinities * AFFINITY_UNIT + shares[rows], "right"
        )
        for chunk, match_counts, pairs in _join_on_member(
            inverted_index, rows, source_ranks, row_limit
        ):
            order = np.argsort(pairs)
            starts = _run_starts(pairs := pairs[order])
            partial_sums = np.add.reduceat(
                np.repeat(affinities[chunk], match_counts)[order], starts
            )
            row = pairs[starts] >> 32
            buyer = pairs[starts] & _LOW_32_MASK
            upper_bound = (
                product_counts[buyer] * np.maximum(shares[row], weak_thresholds[buyer])
                + partial_sums * AFFINITY_UNIT
            )
            row, buyer = _filter_columns(upper_bound >= min_scores[buyer], row, buyer)
            row, buyer = _filter_columns(
                ~_search_sorted(inverted_index, _pack_pairs(ranks[row], buyer))[0],
                row,
                buyer,
            )
            order = np.argsort(links := _pack_pairs(rows[chunk], source_ranks[chunk]))
            links = links[order]
            weights = affinities[chunk][order]
            for subchunk in _pieces(np.arange(len(buyer)), sizes[buyer]):
                candidate_idx = row[subchunk]
                buyer_idx = buyer[subchunk]
                size = sizes[buyer[subchunk]]
                lookup_keys = _pack_pairs(
                    np.repeat(candidate_idx, size),
                    owned_ranks[_concat_ranges(offsets[buyer_idx], size)],
                )
                is_linked, link_idx = _search_sorted(links, lookup_keys)
                total_affinity = np.add.reduceat(
                    weights[link_idx] * is_linked, _offsets(size)
                )
                score = (
                    product_counts[buyer_idx] * shares[candidate_idx]
                    + total_affinity * AFFINITY_UNIT
                )
                yield _filter_columns(
                    score >= min_scores[buyer_idx],
                    buyer_idx,
                    score,
                    ranks[candidate_idx],
                    total_affinity,
                )


def _select_top_k(
    chunks: list[tuple[np.ndarray, ...]], count: int
) -> tuple[np.ndarray, ...]:
    """Return each buyer's top ``count`` products by score, including ties."""
    buyer, score, *other_columns = map(np.concatenate, zip(*chunks, strict=True))
    buyer, score, *other_columns = _filter_columns(
        np.lexsort((-score, buyer)), buyer, score, *other_columns
    )
    cutoff_idx = (
        np.minimum(
            buyer.searchsorted(buyer) + count, buyer.searchsorted(buyer, "right")
        )
        - 1
    )
    return _filter_columns(score >= score[cutoff_idx], buyer, score, *other_columns)


def _join_on_member(
    inverted_index: np.ndarray,
    rows: np.ndarray,
    members: np.ndarray,
    row_limit: np.ndarray | int,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Join ``rows`` on member to the build-side rows whose index is below ``row_limit``.

    Yields chunks of (slice of ``members``, match count per member, packed row index pairs). A row
    is never split across chunks.
    """
    # Probe the index in sorted order for CPU cache locality.
    order = np.argsort(members)
    start, end = np.empty((2, len(members)), np.int64)
    start[order] = inverted_index.searchsorted(_pack_pairs(members, 0)[order])
    end[order] = inverted_index.searchsorted(_pack_pairs(members, row_limit)[order])
    match_counts = end - start
    for chunk in _pieces(rows, match_counts + 1):
        matched_rows = (
            inverted_index[_concat_ranges(start[chunk], match_counts[chunk])]
            & _LOW_32_MASK
        )
        yield chunk, match_counts[chunk], _pack_pairs(
            np.repeat(rows[chunk], match_counts[chunk]), matched_rows
        )


def _rebatch_by_place(batches: _Batches) -> _Batches:
    """Rebatch to a bounded member count without splitting a ``place`` across batches."""
    pending = []
    for incoming in batches:
        batch = pa.concat_batches([*pending, incoming])
        sizes = batch["members"].value_lengths().to_numpy()
        *complete_chunks, last_chunk = _pieces(batch["place"].to_numpy(), sizes)
        yield from (batch[chunk] for chunk in complete_chunks)
        pending = [batch[last_chunk]]
    yield from pending


def _pieces(groups: np.ndarray, sizes: np.ndarray) -> Iterator[slice]:
    """Return slices with a total size of about ``_PIECE`` each, split only at group boundaries."""
    starts = _run_starts(groups)
    boundaries = starts[_run_starts(_offsets(sizes)[starts] // _PIECE)].tolist()
    return map(slice, boundaries, [*boundaries[1:], len(groups)])


def _explode_members(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    sizes = batch["members"].value_lengths().to_numpy()
    return (
        np.repeat(np.arange(len(batch)), sizes),
        batch["members"].flatten().to_numpy(),
    )


def _build_inverted_index(held: pa.RecordBatch) -> np.ndarray:
    rows, members = _explode_members(held)
    return np.sort(_pack_pairs(members, rows))


def _search_sorted(
    sorted_keys: np.ndarray, lookup_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    positions = np.minimum(sorted_keys.searchsorted(lookup_keys), len(sorted_keys) - 1)
    return sorted_keys[positions] == lookup_keys, positions


def _pack_pairs(high: np.ndarray, low: np.ndarray | int) -> np.ndarray:
    return high.astype(np.int64, copy=False) << 32 | low


def _concat_ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.repeat(first - _offsets(sizes), sizes) + np.arange(sizes.sum())


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(values, prepend=-1) != 0)


def _filter_columns(
    indexer: np.ndarray, *columns: np.ndarray
) -> tuple[np.ndarray, ...]:
    return tuple(column[indexer] for column in columns)
