"""Exact top-k inner product search with Fagin's threshold algorithm.

Each shard keeps one sorted list per dimension. A query scans each list in the direction given by the sign of its own
component and computes the full score of every row it visits. The components at the current depth give an upper bound
on the score of any unseen row, so the query stops as soon as its k-th result beats that bound.

Early termination depends on the data: it comes soon with few or correlated dimensions, late with many independent ones.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fangrid.llm.vectors import (
    hash_partition_id,
    to_padded_matrices,
    get_partition_count,
    search_shards,
    filter_valid_vectors,
)

# Queries in a batch scan the lists together and share visited rows, so scoring is a single matrix product.
QUERY_BATCH_SIZE = 64

MAX_SCORE = 2**63 - 1


class ThresholdSearchResult(NamedTuple):
    """Per-query top-k row indices and scores, best first, and the scan depth reached. Missing results have row -1."""

    rows: np.ndarray
    scores: np.ndarray
    depths: np.ndarray


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: float = 256,
    shard_rows: int = 16_384,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's top `k` rows, or all rows if there are fewer.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Each component x is quantized to
    floor(scale * x), and the score is the exact integer inner product, clipped to 64 bits. Ties go to the smaller id,
    and a query never matches its own id. Null ids and vectors with null or non-finite values are dropped, rows are
    deduplicated by id, and shorter vectors are zero-padded.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_shard(
        shard: pa.Table, query_block: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids = shard["vec_id"].to_numpy()
        query_ids = query_block["vec_id"].to_numpy()
        shard_matrix, query_matrix = _to_exact_dtype(
            *(
                np.floor(np.nan_to_num(matrix * scale))
                for matrix in to_padded_matrices(shard, query_block)
            )
        )
        self_indices = np.where(
            np.isin(query_ids, ids), np.searchsorted(ids, query_ids), -1
        )
        sorted_indices = np.argsort(shard_matrix, axis=0)
        batches = [
            slice(start, start + QUERY_BATCH_SIZE)
            for start in range(0, len(query_block), QUERY_BATCH_SIZE)
        ]
        results = [
            run_threshold_algorithm(
                shard_matrix,
                sorted_indices,
                query_matrix[batch],
                self_indices[batch],
                k,
            )
            for batch in batches
        ]
        indices, scores, _ = map(np.concatenate, zip(*results))
        return (
            query_ids[np.nonzero(indices >= 0)[0]],
            ids[indices[indices >= 0]],
            scores[indices >= 0].astype(np.int64),
        )

    valid_vectors, vector_count = filter_valid_vectors(vectors, allow_zero=True)
    shard_count = get_partition_count(vector_count, shard_rows)
    shards = valid_vectors.withColumn("shard", hash_partition_id(shard_count))
    return search_shards(
        shards,
        shard_count,
        filter_valid_vectors(queries, allow_zero=True),
        search_shard,
        "bigint",
        k,
    )


def run_threshold_algorithm(
    vectors: np.ndarray,
    sorted_indices: np.ndarray,
    queries: np.ndarray,
    self_indices: np.ndarray,
    k: int,
) -> ThresholdSearchResult:
    """Run the threshold algorithm, growing the scan depth by about 1.5x per round.

    Column d of `sorted_indices` orders `vectors` by dimension d. Each result is encoded as score * len(vectors) - row,
    so a single comparison also breaks ties in favor of the lower row index.
    """
    num_rows, num_dims = vectors.shape
    top_k = np.full((len(queries), k), -np.inf, vectors.dtype)
    seen = np.zeros(num_rows, bool)
    depths = np.zeros(len(queries), int)
    active, depth = np.arange(len(queries)), 0
    while len(active) and not seen.all():
        active_queries = queries[active]
        next_depth = min(num_rows, depth + depth // 2 + 1)
        is_candidate = np.zeros(num_rows, bool)
        is_candidate[
            sorted_indices[depth:next_depth, (active_queries <= 0).any(axis=0)]
        ] = True
        is_candidate[
            sorted_indices[
                num_rows - next_depth : num_rows - depth,
                (active_queries > 0).any(axis=0),
            ]
        ] = True
        new_rows = np.flatnonzero(is_candidate & ~seen)
        seen |= is_candidate
        results = np.where(
            new_rows == self_indices[active, None],
            -np.inf,
            _clip_scores(active_queries @ vectors[new_rows].T) * num_rows - new_rows,
        )
        top_k[active] = np.partition(np.hstack([top_k[active], results]), -k, axis=1)[
            :, -k:
        ]

        depths[active] = depth = next_depth
        lowest, highest = (
            vectors[sorted_indices[position], np.arange(num_dims)]
            for position in (depth - 1, num_rows - depth)
        )
        upper_bounds = _clip_scores(
            np.maximum(active_queries * lowest, active_queries * highest).sum(axis=1)
        )
        active = active[top_k[active].min(axis=1) < upper_bounds * num_rows]

    top_k = np.sort(top_k, axis=1)[:, ::-1]
    is_found = top_k > -np.inf
    top_k = np.where(is_found, top_k, 0)
    return ThresholdSearchResult(
        np.where(is_found, -top_k % num_rows, -1).astype(np.intp),
        -(-top_k // num_rows),
        depths,
    )


def _clip_scores(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, -MAX_SCORE, MAX_SCORE) if scores.dtype == object else scores


def _to_exact_dtype(
    vectors: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep integer-valued matrices as doubles if every result is exactly representable; otherwise use Python ints."""
    largest_score = (
        int(np.abs(vectors).max()) * int(np.abs(queries).max()) * vectors.shape[1]
    )
    if (largest_score + 1) * len(vectors) < 2**53:
        return vectors, queries
    to_integers = np.frompyfunc(int, 1, 1)
    return to_integers(vectors), to_integers(queries)
