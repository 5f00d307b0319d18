"""Connect related members within groups of any size, without enumerating all pairs.

Connected components need only a spanning forest, so already connected members are never compared
and a group of ``n`` near-duplicates costs about ``n`` comparisons. No task holds more than two
blocks:

1. A large group is hash-partitioned into blocks, and a few *anchors* are replicated to every block.
   Each block is processed independently. The members connected to the best-connected anchor form
   the group's *core*.
2. The remaining members are compared with each other and with the core, one pair of blocks (a
   *tile*) at a time, so no connection is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm import arrays
from tillhouse.llm.batches import Columns, map_batches, rebatch_by_group
from tillhouse.llm.tables import lookup_table, alias_columns
from tillhouse.session import materialize_as_table

# Maps two arrays of row indices to a mask of related pairs. The left row is constant within a tile.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Builds the predicate for a batch of members, given each member's tile index.
PairPredicateFactory = Callable[[pa.RecordBatch, np.ndarray], PairPredicate]

_ANCHORS = 16
_TILE_KEYS = ["group", "low_block", "high_block"]


def find_spanning_edges(
    members: DataFrame, relation: PairPredicateFactory, block_weight: int
) -> DataFrame:
    """Return (``id``, ``root``) edges spanning the connected components of ``relation`` per group.

    ``members`` is a materialized table with the long columns ``group``, ``id`` and ``weight``, plus
    any columns the relation reads. The total weight of a block is about ``block_weight``.
    """
    group_stats = {
        "blocks": ceil(F.sum("weight") / block_weight),
        "size": count("*"),
        "lightest": F.min(struct("weight", "id"))["id"],
    }
    large_groups = lookup_table(
        members.groupBy("group")
        .agg(*alias_columns(group_stats))
        .filter(col("blocks") > 1)
    )
    n_blocks = coalesce("blocks", lit(1))
    anchor_stride = greatest(floor(col("size") / _ANCHORS), 4 * n_blocks)
    # The lowest-weight member has the least unique text, so it is the most likely to match others.
    is_anchor = (pmod(xxhash64("id"), anchor_stride) == 0) | (
        col("id") == col("lightest")
    )
    assigned = members.join(large_groups, "group", "left").select(
        *members.columns,
        col("id").alias("label"),
        when(is_anchor, 0).otherwise(1).alias("side"),
        explode(
            when(is_anchor, _all_block_ids(n_blocks)).otherwise(
                array(_assign_block(n_blocks))
            )
        ).alias("block"),
    )
    single_block_tiles = assigned.withColumns(
        {"low_block": col("block"), "high_block": col("block")}
    )
    edges = materialize_as_table(_find_tile_edges(single_block_tiles, relation))
    if not large_groups.isEmpty():
        large_group_members = members.join(large_groups, "group", "left_semi")
        roots = edges.join(large_groups, "group", "left_semi").groupBy("group", "id")
        labelled = large_group_members.join(
            roots.agg(F.min("root").alias("label")), ["group", "id"], "left"
        )
        labelled = materialize_as_table(
            labelled.withColumn("label", coalesce("label", "id"))
        )
        edges = edges.union(
            _find_tile_edges(
                _replicate_to_block_pairs(labelled, block_weight), relation
            )
        )
    return edges.select("id", "root")


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("group", "id"), n_blocks)


def _all_block_ids(n_blocks: Column) -> Column:
    return sequence(lit(0).cast("long"), n_blocks - 1)


def _replicate_to_block_pairs(labelled: DataFrame, block_weight: int) -> DataFrame:
    """Replicate members to one tile per pair of blocks, skipping pairs within the core."""
    block_plans = (
        labelled.groupBy("group", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            F.max(struct("weight", "label"))["label"].alias("core"),
            ceil(F.max("weight") / block_weight).alias("core_blocks"),
            ceil((F.sum("weight") - F.max("weight")) / block_weight).alias(
                "rest_blocks"
            ),
        )
        .filter(col("rest_blocks") > 0)
    )
    core_blocks = col("core_blocks")
    rest_blocks = col("rest_blocks")
    in_core = col("label") == col("core")
    return (
        labelled.join(lookup_table(block_plans), "group")
        .select(
            *labelled.columns,
            when(in_core, rest_blocks + _assign_block(core_blocks))
            .otherwise(_assign_block(rest_blocks))
            .alias("side"),
            explode(
                _all_block_ids(
                    when(in_core, rest_blocks).otherwise(rest_blocks + core_blocks)
                )
            ).alias("partner"),
        )
        .withColumn("low_block", least("side", "partner"))
        .withColumn("high_block", greatest("side", "partner"))
    )


def _find_tile_edges(tiles: DataFrame, relation: PairPredicateFactory) -> DataFrame:
    sorted_tiles = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "side", "id"
    )
    schema = "group long, id long, root long"
    return map_batches(
        sorted_tiles, schema, partial(_tile_edges_kernel, relation=relation)
    )


def _tile_edges_kernel(
    batches: Iterator[pa.RecordBatch], relation: PairPredicateFactory
) -> Iterator[Columns]:
    for batch, offsets in rebatch_by_group(batches, _TILE_KEYS):
        tile_ids = arrays.sizes_to_row_indices(np.diff(offsets))
        labels = batch["label"].to_numpy()
        # All pairs in a single-block tile are candidates, so give each member its own side.
        is_single_block = (
            batch["low_block"].to_numpy() == batch["high_block"].to_numpy()
        )
        sides = np.where(
            is_single_block, np.arange(len(batch)), batch["side"].to_numpy()
        )
        tile_label_keys = tile_ids << 32 | arrays.factorize(labels)[1]
        _, first_rows, label_indices = np.unique(
            tile_label_keys, return_index=True, return_inverse=True
        )
        roots = _find_component_roots(
            first_rows[label_indices], tile_ids, sides, relation(batch, tile_ids)
        )
        merged_rows = first_rows[roots[first_rows] != first_rows]
        groups = batch["group"].take(merged_rows)
        yield {
            "group": groups,
            "id": labels[merged_rows],
            "root": labels[roots[merged_rows]],
        }


def _find_component_roots(
    roots: np.ndarray, tile_ids: np.ndarray, sides: np.ndarray, predicate: PairPredicate
) -> np.ndarray:
    """Return the first row of each row's component, starting from the known ``roots``.

    Each pass takes the first pending row of every tile as a pivot, compares it with the tile's
    other pending rows, and removes it from the pending set.
    """
    pending = np.arange(len(roots))
    while len(pending):
        starts = arrays.run_starts(tile_ids[pending])
        sizes = np.diff(starts, append=len(pending))
        pivots = np.repeat(pending[starts], sizes)
        root_differs = roots[pending] != roots[pivots]
        side_differs = sides[pending] != sides[pivots]
        left = pivots[root_differs & side_differs]
        right = pending[root_differs & side_differs]
        is_match = predicate(left, right)
        if is_match.any():
            left = roots[left[is_match]]
            right = roots[right[is_match]]
            root_map = np.arange(len(roots))
            np.minimum.at(root_map, left, right)
            root_map[right] = root_map[left]
            roots = root_map[roots]
        is_tile_active = np.logical_or.reduceat(
            root_differs, starts
        ) & np.logical_or.reduceat(side_differs, starts)
        pending = pending[np.repeat(is_tile_active, sizes) & (pending != pivots)]
    return roots
