"""Per-shard approximate nearest neighbor graph over unit vectors, based on Vamana (Subramanya et al., 2019).

Points are inserted in batches so that each step is vectorized. A graph is a matrix with one row of neighbors per
node; unused slots are padded with the node's own index.
"""

from dataclasses import dataclass

import numpy as np

from fangrid.llm.arrays import concat_ranges, find_run_starts

BATCH_SIZE = 256

# Searches start from the first nodes, which are a random sample. Using several avoids getting stuck in one cluster.
NUM_ENTRY_POINTS = 32


@dataclass(frozen=True)
class GraphConfig:
    """Graph build settings. Each node keeps up to `degree` of the `build_beam` nearest nodes found by beam search.

    A candidate is pruned if a selected neighbor is `alpha` times closer to it than the node is. Values above 1 relax
    the rule and retain some long-range edges, which shorten searches.
    """

    degree: int = 32
    build_beam: int = 48
    alpha: float = 1.2


def build(points: np.ndarray, config: GraphConfig) -> np.ndarray:
    """Build the graph from randomly ordered points. An extra edge to each node's successor guarantees reachability."""
    nodes = np.arange(len(points))
    graph = np.repeat(nodes[:, None], config.degree * 3 // 2, axis=1)
    num_inserted = 1
    while num_inserted < len(points):
        new_nodes = nodes[
            num_inserted : num_inserted + min(max(1, num_inserted // 4), BATCH_SIZE)
        ]
        candidates = beam_search(
            points[:num_inserted],
            graph[:num_inserted],
            points[new_nodes],
            config.build_beam,
        )
        graph[new_nodes, : config.degree] = robust_prune(
            points,
            new_nodes,
            np.where(candidates < 0, new_nodes[:, None], candidates),
            config,
        )
        _add_reverse_edges(points, graph, new_nodes, config)
        num_inserted += len(new_nodes)
    for start in range(0, len(points), BATCH_SIZE):
        batch = nodes[start : start + BATCH_SIZE]
        graph[batch, : config.degree] = robust_prune(
            points, batch, graph[batch], config
        )
    graph = graph[:, : config.degree]
    successors = np.roll(nodes, -1)
    return np.column_stack(
        [graph, np.where((graph == successors[:, None]).any(axis=1), nodes, successors)]
    )


def beam_search(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the `beam_width` nearest nodes found for each query, unordered and padded with -1.

    Each step expands the nearest open (unexpanded) node in the beam, until none remain.
    """
    beam = np.full((len(queries), beam_width), -1)
    beam_scores = np.full(beam.shape, -np.inf, points.dtype)
    is_open, visited = np.zeros(beam.shape, bool), np.zeros(
        (len(queries), len(points)), bool
    )
    result, active = beam.copy(), np.arange(len(queries))
    candidates = np.tile(
        np.arange(min(NUM_ENTRY_POINTS, len(points))), (len(queries), 1)
    )
    while len(active):
        is_new = ~visited[active[:, None], candidates]
        visited[active[:, None], candidates] = True
        scores = np.where(
            is_new,
            (points.take(candidates, axis=0) @ queries[active, :, None])[..., 0],
            -np.inf,
        )
        merged = np.hstack([beam, np.where(is_new, candidates, -1)]), np.hstack(
            [beam_scores, scores]
        )
        top_indices = np.argpartition(merged[1], -beam_width, axis=1)[:, -beam_width:]
        top_indices += np.arange(len(active))[:, None] * merged[1].shape[1]
        beam, beam_scores, is_open = (
            values.take(top_indices)
            for values in (*merged, np.hstack([is_open, is_new]))
        )

        has_open = is_open.any(axis=1)
        if not has_open.all():
            result[active[~has_open]] = beam[~has_open]
            active, beam, beam_scores, is_open = (
                values[has_open] for values in (active, beam, beam_scores, is_open)
            )
        nearest = np.arange(len(active)), np.where(
            is_open, beam_scores, -np.inf
        ).argmax(axis=1)
        is_open[nearest] = False
        candidates = graph[beam[nearest]]
    return result


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, config: GraphConfig
) -> np.ndarray:
    """Select each node's neighbors by repeatedly taking the nearest candidate and pruning those it dominates."""
    vectors = points.take(candidates, axis=0)
    rows = np.arange(len(nodes))
    # Half the squared distance, which for unit vectors is one minus the cosine.
    distances = np.where(
        candidates == nodes[:, None],
        np.inf,
        1 - (vectors @ points[nodes, :, None])[..., 0],
    )
    cosines = vectors @ np.ascontiguousarray(vectors.transpose(0, 2, 1))
    neighbors = np.empty((len(nodes), config.degree), nodes.dtype)
    for slot in range(config.degree):
        nearest = rows, distances.argmin(axis=1)
        neighbors[:, slot] = np.where(
            distances[nearest] < np.inf, candidates[nearest], nodes
        )
        distances[config.alpha**2 * (1 - cosines[nearest]) <= distances] = np.inf
        distances[nearest] = np.inf
    return neighbors


def _add_reverse_edges(
    points: np.ndarray, graph: np.ndarray, new_nodes: np.ndarray, config: GraphConfig
) -> None:
    """Add the reverse of each new edge. Rows have spare slots, so a node is pruned only when its row overflows."""
    rows, slots = np.nonzero(graph[new_nodes] != new_nodes[:, None])
    order = np.argsort(graph[new_nodes[rows], slots], kind="stable")
    sources = new_nodes[rows[order]]
    destinations = graph[new_nodes[rows], slots][order]
    run_starts = find_run_starts(destinations)
    nodes = destinations[run_starts]
    added_counts = np.diff(run_starts, append=len(destinations))
    degrees = (graph[nodes] != nodes[:, None]).sum(axis=1)

    capacity = graph.shape[1]
    neighbors = np.repeat(
        nodes[:, None], max(capacity, (degrees + added_counts).max()), axis=1
    )
    neighbors[:, :capacity] = graph[nodes]
    neighbors[
        np.repeat(np.arange(len(nodes)), added_counts),
        concat_ranges(degrees, added_counts),
    ] = sources
    overflow_rows = np.flatnonzero(degrees + added_counts > capacity)
    for start in range(0, len(overflow_rows), BATCH_SIZE):
        batch = overflow_rows[start : start + BATCH_SIZE]
        neighbors[batch, : config.degree] = robust_prune(
            points, nodes[batch], neighbors[batch], config
        )
        neighbors[batch, config.degree :] = nodes[batch, None]
    graph[nodes] = neighbors[:, :capacity]
