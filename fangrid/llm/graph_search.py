"""Approximate nearest neighbor search by cosine similarity, using one robustly pruned graph per shard.

The index is a plain table that can be written and read back. Each query runs a beam search on every shard, and the
candidates are reranked by exact cosine similarity.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fangrid.llm.arrays import (
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from fangrid.llm.pruned_graph import BATCH_SIZE, GraphConfig, beam_search, build
from fangrid.llm.vectors import (
    repartition_by_group,
    hash_partition_id,
    iter_groups,
    to_padded_matrices,
    get_partition_count,
    search_shards,
    filter_valid_vectors,
)
from fangrid.sources.scratch import materialize


def build_index(
    vectors: DataFrame, config: GraphConfig = GraphConfig(), shard_rows: int = 4096
) -> DataFrame:
    """Build a graph index with the `vec_id`, `embedding`, `shard`, `node` and `neighbors` of each valid row.

    Rows with a null id, a zero vector or any element that is not a finite number are dropped. Rows are deduplicated
    by id, and other columns are ignored. Within a shard, vectors with exactly the same direction share a node.
    """

    def index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_groups(batches, "shard"):
            unit_vectors, inverse = np.unique(
                _l2_normalize(to_padded_matrices(shard)[0]), axis=0, return_inverse=True
            )
            order = np.random.default_rng(0).permutation(len(unit_vectors))
            nodes = np.argsort(order)[inverse.ravel()].astype(np.int32)
            edges = build(unit_vectors[order], config)[nodes].astype(np.int32)
            is_edge = edges != nodes[:, None]
            neighbors = to_list_array(
                edges[is_edge], lengths_to_offsets(is_edge.sum(axis=1))
            )
            yield from shard.append_column("node", pa.array(nodes)).append_column(
                "neighbors", neighbors
            ).to_batches()

    valid_df, row_count = filter_valid_vectors(vectors, allow_zero=False)
    shard_count = get_partition_count(row_count, shard_rows)
    sharded_df = repartition_by_group(
        valid_df.withColumn("shard", hash_partition_id(shard_count)),
        "shard",
        shard_count,
    )
    columns = [f"{name} {data_type}" for name, data_type in sharded_df.dtypes]
    return materialize(
        sharded_df.mapInArrow(
            index_shards, ", ".join([*columns, "node int", "neighbors array<int>"])
        )
    )


def nearest_neighbors(
    index: DataFrame, queries: DataFrame, k: int = 5, beam_width: int = 64
) -> DataFrame:
    """Return the `query_id`, `rank`, `vec_id` and cosine `score` of up to `k` approximate neighbors per query.

    Queries have `vec_id` and `embedding` columns and are filtered like indexed rows. The score is computed in double
    precision from the original vectors, zero-padding the shorter one. Ties go to the smaller id, and a query's own id
    is excluded from its results. A larger `beam_width` improves recall.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_shard(
        shard: pa.Table, query_table: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shard = shard.sort_by([("node", "ascending"), ("vec_id", "ascending")])
        ids = shard["vec_id"].to_numpy()
        query_ids = query_table["vec_id"].to_numpy()
        shard_vectors, query_vectors = map(
            _rescale_vectors, to_padded_matrices(shard, query_table)
        )
        _, node_starts, rows_per_node = np.unique(
            shard["node"].to_numpy(), return_index=True, return_counts=True
        )
        points = _l2_normalize(shard_vectors[node_starts])
        graph = _to_adjacency_array(shard["neighbors"].take(node_starts))

        results = []
        for start in range(0, len(query_table), BATCH_SIZE):
            beams = beam_search(
                points,
                graph,
                _l2_normalize(query_vectors[start : start + BATCH_SIZE]),
                max(beam_width, k + 1),
            )
            for query_idx, nodes in enumerate(beams, start):
                candidates = concat_ranges(
                    node_starts[nodes[nodes >= 0]], rows_per_node[nodes[nodes >= 0]]
                )
                candidates = candidates[ids[candidates] != query_ids[query_idx]]
                scores = _cosine_similarities(
                    shard_vectors[candidates], query_vectors[query_idx]
                )
                top_k = np.lexsort([ids[candidates], -scores])[:k]
                results.append(
                    (
                        np.full(len(top_k), query_ids[query_idx]),
                        ids[candidates[top_k]],
                        scores[top_k],
                    )
                )
        return tuple(map(np.concatenate, zip(*results)))

    shard_count = (index.agg(F.max("shard")).first()[0] or 0) + 1
    return search_shards(
        index,
        shard_count,
        filter_valid_vectors(queries, allow_zero=False),
        search_shard,
        "double",
        k,
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow and underflow when squaring. Cosines are unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _cosine_similarities(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute cosine similarity to `query`, summing row by row so equal vectors score the same in any position."""
    return (vectors * query).sum(axis=1) / (
        np.sqrt(np.square(vectors).sum(axis=1)) * np.sqrt(np.square(query).sum())
    )


def _to_adjacency_array(neighbors: pa.ChunkedArray) -> np.ndarray:
    neighbor_ids, offsets = flatten_lists(neighbors)
    degrees = np.diff(offsets)
    graph = np.repeat(np.arange(len(degrees))[:, None], max(1, degrees.max()), axis=1)
    graph[np.arange(graph.shape[1]) < degrees[:, None]] = neighbor_ids
    return graph
