"""Brute-force reference implementations of the graph algorithms."""

from collections import Counter

import numpy as np


def exact_pagerank(weights: dict[tuple, int], damping: float = 0.85) -> dict:
    """Compute PageRank by solving its linear system. `weights` must contain each edge in both directions."""
    node_index = {node: i for i, node in enumerate(sorted({src for src, _ in weights}))}
    adjacency = np.zeros((len(node_index), len(node_index)))
    for (src, dst), weight in weights.items():
        adjacency[node_index[dst], node_index[src]] = weight
    system = np.eye(len(node_index)) - damping * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                system, np.full(len(node_index), 1 - damping) / len(node_index)
            ),
        )
    )


def modularity(edges: list[tuple], community: dict) -> float:
    total_weight = sum(weight for _, _, weight in edges)
    internal_weight = sum(
        weight for src, dst, weight in edges if community[src] == community[dst]
    )
    strengths = Counter()
    for src, dst, weight in edges:
        strengths[community[src]] += weight
        strengths[community[dst]] += weight
    return internal_weight / total_weight - sum(
        (strength / (2 * total_weight)) ** 2 for strength in strengths.values()
    )


def connected_components(edges: list[tuple]) -> set[frozenset]:
    components = {}
    for src, dst, *_ in edges:
        merged = components.get(src, frozenset([src])) | components.get(
            dst, frozenset([dst])
        )
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def partition(labels: dict) -> set[frozenset]:
    return {
        frozenset(node for node in labels if labels[node] == label)
        for label in set(labels.values())
    }
