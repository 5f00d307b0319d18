"""Pure Python reference implementations of algorithms that are hard to express in SQL."""

from collections import Counter
from itertools import combinations
from math import prod


def connected_components(edges):
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def page_ranks(nodes, edges, iterations=20):
    """Return (node, in-degree, out-degree, PageRank) rows for a list of (source, target) edges."""
    out_degree = Counter(a for a, _ in edges)
    in_degree = Counter(b for _, b in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_degree[node])
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return [(node, in_degree[node], out_degree[node], scores[node]) for node in nodes]


def frequent_itemsets(baskets, min_baskets, max_size):
    """Return (items, basket count, support, lift) rows by counting the subsets of every basket."""
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, max_size + 1)
        for subset in combinations(sorted(basket), size)
    )
    support = {subset: count / len(baskets) for subset, count in counts.items()}
    return [
        (
            list(items),
            count,
            support[items],
            support[items] / prod(support[i,] for i in items),
        )
        for items, count in counts.items()
        if count >= min_baskets and len(items) > 1
    ]
