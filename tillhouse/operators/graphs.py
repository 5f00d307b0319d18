"""Graph algorithms as iterative joins. Neighbours are aggregated, never collected into lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    when,
)

from tillhouse.functions.columns import coalesce_zero
from tillhouse.operators.frames import literal_dataframe, union_all
from tillhouse.operators.joins import join_summary
from tillhouse.session import materialize, materialize_as_table

_TELEPORT_NODE = -1
_ITERATIONS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's smallest node, the ``root``.

    Roots are omitted from the result. Each iteration makes a node's smallest neighbour its parent,
    shortcuts it to its grandparent, and rewires all other edges to the parents (Liu and Tarjan,
    "Simple Concurrent Labeling Algorithms for Connected Components", 2019). Path lengths halve in
    each iteration, and the edge count never grows.
    """
    initial_edges = edges.toDF("one", "other").withColumn("moved", lit(True))
    current_edges = materialize_as_table(_canonicalise_edges(initial_edges))
    while not current_edges.filter("moved").isEmpty():
        parents = current_edges.groupBy("high").agg(F.min("low"))
        with_parents = join_summary(
            current_edges, parents.toDF("high", "high_hook"), ["high"]
        )
        with_parents = join_summary(
            with_parents, parents.toDF("low", "low_hook"), ["low"]
        )
        is_parent_edge = col("low") == col("high_hook")
        rewired_edges = with_parents.select(
            when(is_parent_edge, col("high")).otherwise(col("high_hook")).alias("one"),
            coalesce("low_hook", "low").alias("other"),
            (~is_parent_edge | col("low_hook").isNotNull()).alias("moved"),
        )
        current_edges = materialize_as_table(_canonicalise_edges(rewired_edges))
    return current_edges.select(col("high").alias("node"), col("low").alias("root"))


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger to the smaller node, dropping duplicates and self-loops."""
    return (
        edges.filter(col("one") != col("other"))
        .groupBy(
            greatest("one", "other").alias("high"), least("one", "other").alias("low")
        )
        .agg(bool_or("moved").alias("moved"))
    )


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank, returning ``node``, ``weight_in``, ``weight_out`` and ``score``.

    ``edges`` has ``source``, ``target`` and ``weight``; a row with a null source only declares its
    target as a node. Scores start uniform, and dangling nodes redistribute theirs across all nodes,
    so scores sum to 1.

    All uniformly distributed score is held in a virtual teleport node: a node's total is its own
    score plus an equal share of the teleport node's. Each iteration is therefore a single join and
    sum, with no global total to collect between iterations.
    """
    edges = materialize(edges)
    # Shuffle compact numeric IDs rather than potentially long node names.
    nodes = materialize(
        _compute_weighted_degrees(edges).withColumn("id", monotonically_increasing_id())
    )
    uniform_prob = 1 / max(nodes.count(), 1)
    transitions = materialize(_build_transitions(edges, nodes, damping, uniform_prob))

    scores = literal_dataframe(
        edges.sparkSession, "id bigint, score double", [(_TELEPORT_NODE, 1.0)]
    )
    for iteration in range(1, iterations + 1):
        scores = _propagate_scores(scores, transitions)
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    self_loops = nodes.select("id", col("id").alias("to"), lit(1.0).alias("share"))
    teleport_transitions = self_loops.withColumns(
        {"id": lit(_TELEPORT_NODE), "share": lit(uniform_prob)}
    )
    final_scores = _propagate_scores(
        scores, self_loops.unionByName(teleport_transitions)
    )
    return nodes.join(final_scores, "id").select(
        "node", "weight_in", "weight_out", "score"
    )


def _propagate_scores(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    incoming_score = F.sum(col("score") * col("share"))
    return (
        join_summary(transitions, scores, ["id"])
        .groupBy("to")
        .agg(incoming_score)
        .toDF("id", "score")
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, damping: float, uniform_prob: float
) -> DataFrame:
    """Return each ``id`` -> ``to`` transition probability (``share``), teleport node included."""
    sources = nodes.select(col("node").alias("source"), "id", "weight_out")
    targets = nodes.select(col("node").alias("target"), col("id").alias("to"))
    edge_transitions = (
        edges.join(sources, "source")
        .join(targets, "target")
        .select(
            "id", "to", (damping * col("weight") / col("weight_out")).alias("share")
        )
    )
    teleport_prob = when(col("weight_out") > 0, 1 - damping).otherwise(1.0)
    node_transitions = edge_transitions.union(
        nodes.select("id", lit(_TELEPORT_NODE), teleport_prob)
    )
    # All nodes share the teleport node's score equally, so its transitions are the mean of theirs.
    teleport_transitions = node_transitions.groupBy("to").agg(
        (F.sum("share") * uniform_prob).alias("share")
    )
    return node_transitions.unionByName(
        teleport_transitions.withColumn("id", lit(_TELEPORT_NODE))
    )


def _compute_weighted_degrees(edges: DataFrame) -> DataFrame:
    is_edge = col("source").isNotNull()
    incoming = edges.select("target", when(is_edge, col("weight"))).toDF(
        "node", "weight_in"
    )
    outgoing = (
        edges.filter(is_edge).select("source", "weight").toDF("node", "weight_out")
    )
    totals = [
        coalesce_zero(F.sum(name)).alias(name) for name in ("weight_in", "weight_out")
    ]
    return union_all([incoming, outgoing]).groupBy("node").agg(*totals)
