"""Spanning forests, used to reduce the number of edges within each cluster of duplicates."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fangrid.operators.graph import connected_components
from fangrid.settings import SLICE_ROWS
from fangrid.sources.scratch import materialize


def spanning_forest(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run Borůvka's algorithm on the edges from `src` to `dst`, which must be sorted highest priority first.

    Return the indices of the edges in the forest, the distinct nodes, and the root of each node's tree.
    """
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    edges = np.arange(len(src))
    in_forest = np.zeros(len(src), bool)
    roots = np.arange(len(nodes))
    while len(edges := edges[roots[endpoints[0, edges]] != roots[endpoints[1, edges]]]):
        min_edge = np.full(len(nodes), len(src))
        for endpoint in endpoints:
            np.minimum.at(min_edge, roots[endpoint[edges]], edges)
        trees = np.flatnonzero(min_edge < len(src))
        in_forest[min_edge[trees]] = True
        targets = roots[endpoints[:, min_edge[trees]]].sum(axis=0) - trees
        # Two trees that select the same edge would form a cycle, so the one with the lower index stays a root.
        roots[trees] = np.where(
            min_edge[targets] == min_edge[trees], np.minimum(trees, targets), targets
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return np.flatnonzero(in_forest), nodes, nodes[roots]


def components(edges: DataFrame, num_edges: int) -> DataFrame:
    """Label each `node` with a representative node of its connected component, as `component`.

    `edges` must be materialized, with `num_edges` rows and endpoint columns `a` and `b`. Each task first contracts a
    partition of bounded size, so only components that span partitions need iterative joins.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partition_batches := list(batches):
            table = pa.Table.from_batches(partition_batches)
            _, nodes, roots = spanning_forest(
                table["a"].to_numpy(), table["b"].to_numpy()
            )
            yield pa.record_batch({"a": nodes, "b": roots})

    num_partitions = max(1, math.ceil(num_edges / SLICE_ROWS.get(edges.sparkSession)))
    star_edges = edges.repartition(num_partitions).mapInArrow(
        contract_partition, "a bigint, b bigint"
    )
    return materialize(
        connected_components(star_edges)
        if num_partitions > 1
        else star_edges.toDF("node", "component")
    )
